WITH feed AS (
    SELECT DISTINCT * FROM funnel_weeks
    QUALIFY dense_rank() OVER (PARTITION BY funnel_id, week ORDER BY loaded_at DESC, batch_id DESC) = 1
),
quarters AS (
    SELECT funnel_id, channel, CAST(date_trunc('quarter', week) AS DATE) AS quarter,
        CAST(coalesce(sum(ad_spend), 0) AS DOUBLE) / count(DISTINCT week) AS s, CAST(coalesce(sum(revenue), 0) AS DOUBLE) / count(DISTINCT week) AS r
    FROM feed WHERE channel IS NOT NULL GROUP BY ALL HAVING count(DISTINCT week) >= 8
),
pairs AS (
    SELECT q.*, p.s AS s0, p.r AS r0, q.r / p.r AS growth
    FROM quarters q JOIN quarters p ON p.funnel_id = q.funnel_id AND p.channel = q.channel AND p.quarter = q.quarter - INTERVAL 3 MONTH
    WHERE q.s > 0 AND p.s > 0 AND p.r > 0
),
peers AS (
    SELECT a.funnel_id, a.channel, a.quarter, b.growth
    FROM pairs a JOIN pairs b ON b.channel = a.channel AND b.quarter = a.quarter AND b.funnel_id <> a.funnel_id
    WHERE a.s >= 1.5 * a.s0 AND b.s / b.s0 BETWEEN 0.9 AND 1.1
    QUALIFY row_number() OVER (PARTITION BY a.funnel_id, a.channel, a.quarter ORDER BY abs(b.r0 / b.s0 - a.r0 / a.s0), b.funnel_id) <= 5
),
means AS (SELECT funnel_id, channel, quarter, CAST(count(*) AS INT) AS n_peers, avg(growth) AS peer_growth FROM peers GROUP BY ALL)
SELECT a.funnel_id, a.channel, a.quarter, s - s0 AS extra_spend, growth, coalesce(n_peers, 0) AS n_peers, peer_growth,
    (growth - peer_growth) * r0 AS extra_revenue, (growth - peer_growth) * r0 / (s - s0) AS extra_roas
FROM pairs a LEFT JOIN means m ON m.funnel_id = a.funnel_id AND m.channel = a.channel AND m.quarter = a.quarter
WHERE s >= 1.5 * s0
