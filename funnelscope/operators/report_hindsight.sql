WITH deliveries AS (
    SELECT funnel_id, week, loaded_at, batch_id, coalesce(sum(revenue), 0) AS revenue,
        coalesce(sum(visitors), 0) AS visitors, coalesce(sum(purchases), 0) AS purchases, coalesce(sum(ad_spend), 0) AS ad_spend
    FROM (SELECT DISTINCT * FROM funnel_weeks) GROUP BY ALL
),
reports AS (
    SELECT DISTINCT funnel_id, week, side, CASE side WHEN 'then' THEN CAST(week + 14 AS TIMESTAMP) ELSE TIMESTAMP '9999-01-01' END AS made_at
    FROM funnel_weeks, (VALUES ('then'), ('now')) sides(side)
),
known AS (
    SELECT r.funnel_id, r.week, r.side, d.week = r.week AS own, d.revenue,
        CASE WHEN d.visitors <> 0 THEN CAST(d.purchases AS DOUBLE) / CAST(d.visitors AS DOUBLE) END AS cvr,
        CASE WHEN d.ad_spend <> 0 THEN CAST(d.revenue AS DOUBLE) / CAST(d.ad_spend AS DOUBLE) END AS roas
    FROM reports r JOIN deliveries d ON d.funnel_id = r.funnel_id AND d.week <= r.week AND d.loaded_at < r.made_at
    QUALIFY row_number() OVER (PARTITION BY r.funnel_id, r.week, r.side, d.week = r.week ORDER BY d.week DESC, d.loaded_at DESC, d.batch_id DESC) = 1
),
sides AS (
    SELECT r.funnel_id, r.week, r.side, o.revenue,
        list_filter([
            CASE WHEN b.cvr <> 0 AND o.cvr / b.cvr - 1 < -0.10 THEN 'cvr_drop' END,
            CASE WHEN b.revenue <> 0 AND CAST(o.revenue AS DOUBLE) / CAST(b.revenue AS DOUBLE) - 1 < -0.15 THEN 'revenue_drop' END,
            CASE WHEN o.roas < 2 THEN 'roas_floor' END
        ], lambda rule: rule IS NOT NULL) AS alerts
    FROM reports r
    LEFT JOIN known o ON o.funnel_id = r.funnel_id AND o.week = r.week AND o.side = r.side AND o.own
    LEFT JOIN known b ON b.funnel_id = r.funnel_id AND b.week = r.week AND b.side = r.side AND NOT b.own
)
SELECT t.funnel_id, t.week, t.revenue AS revenue_then, n.revenue AS revenue_now, t.alerts AS alerts_then, n.alerts AS alerts_now
FROM sides t JOIN sides n ON n.funnel_id = t.funnel_id AND n.week = t.week
WHERE t.side = 'then' AND n.side = 'now'
