-- Weeks whose revenue fell more than 15% or conversion more than 10% against the previous observed week.
WITH t AS (
    SELECT funnel_id, week,
           CAST(coalesce(sum(revenue), 0) AS DOUBLE) AS revenue,
           CAST(coalesce(sum(visitors), 0) AS BIGINT) AS visitors,
           CAST(coalesce(sum(purchases), 0) AS BIGINT) AS purchases
    FROM funnel_weeks GROUP BY funnel_id, week
), w AS (
    SELECT *, CASE WHEN visitors <> 0 THEN CAST(purchases AS DOUBLE) / CAST(visitors AS DOUBLE) END AS cvr FROM t
), l AS (
    SELECT *, lag(revenue) OVER (PARTITION BY funnel_id ORDER BY week) AS p_rev,
              lag(cvr) OVER (PARTITION BY funnel_id ORDER BY week) AS p_cvr
    FROM w
), c AS (
    SELECT funnel_id, week,
           CASE WHEN p_rev <> 0 THEN revenue / p_rev - 1 END AS rev_wow,
           CASE WHEN p_cvr <> 0 THEN cvr / p_cvr - 1 END AS cvr_wow
    FROM l
)
SELECT funnel_id, 'revenue_drop' AS rule, week, CAST(NULL AS VARCHAR) AS channel, rev_wow AS value, CAST(-0.15 AS DOUBLE) AS threshold
FROM c WHERE rev_wow < -0.15
UNION ALL
SELECT funnel_id, 'cvr_drop', week, CAST(NULL AS VARCHAR), cvr_wow, CAST(-0.10 AS DOUBLE) FROM c WHERE cvr_wow < -0.10
