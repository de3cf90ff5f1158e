-- Visitors, purchases and conversion percent per funnel and exact channel label.
WITH t AS (
    SELECT funnel_id, channel,
           CAST(coalesce(sum(visitors), 0) AS BIGINT) AS visitors,
           CAST(coalesce(sum(purchases), 0) AS BIGINT) AS purchases
    FROM funnel_weeks WHERE channel IS NOT NULL GROUP BY funnel_id, channel
)
SELECT funnel_id, channel, visitors, purchases,
       CASE WHEN visitors <> 0 THEN 100.0 * CAST(purchases AS DOUBLE) / CAST(visitors AS DOUBLE) END AS cvr_pct
FROM t
