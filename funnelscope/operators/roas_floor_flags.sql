-- Weeks whose blended ROAS is below 2; zero-spend weeks never fire.
WITH t AS (
    SELECT funnel_id, week,
           CAST(coalesce(sum(revenue), 0) AS DOUBLE) AS revenue,
           CAST(coalesce(sum(ad_spend), 0) AS DOUBLE) AS ad_spend
    FROM funnel_weeks GROUP BY funnel_id, week
), r AS (
    SELECT funnel_id, week, CASE WHEN ad_spend <> 0 THEN revenue / ad_spend END AS roas FROM t
)
SELECT funnel_id, 'roas_floor' AS rule, week, CAST(NULL AS VARCHAR) AS channel, roas AS value, CAST(2.0 AS DOUBLE) AS threshold
FROM r WHERE roas < 2
