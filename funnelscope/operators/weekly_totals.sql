-- Per funnel and week, totals over all channels with conversion and blended ROAS.
WITH t AS (
    SELECT funnel_id, week,
           CAST(coalesce(sum(revenue), 0) AS DECIMAL(28,4)) AS revenue,
           CAST(coalesce(sum(visitors), 0) AS BIGINT) AS visitors,
           CAST(coalesce(sum(purchases), 0) AS BIGINT) AS purchases,
           CAST(coalesce(sum(ad_spend), 0) AS DECIMAL(28,4)) AS ad_spend
    FROM funnel_weeks GROUP BY funnel_id, week
)
SELECT funnel_id, week, revenue, visitors, purchases, ad_spend,
       CASE WHEN visitors <> 0 THEN CAST(purchases AS DOUBLE) / CAST(visitors AS DOUBLE) END AS cvr,
       CASE WHEN ad_spend <> 0 THEN CAST(revenue AS DOUBLE) / CAST(ad_spend AS DOUBLE) END AS roas
FROM t
