-- Relative revenue change from a funnel's first week to its last; needs two weeks.
WITH t AS (
    SELECT funnel_id, week, CAST(coalesce(sum(revenue), 0) AS DECIMAL(28,4)) AS revenue
    FROM funnel_weeks GROUP BY funnel_id, week
), e AS (
    SELECT funnel_id, count(*) AS n, arg_min(revenue, week) AS first_rev, arg_max(revenue, week) AS last_rev
    FROM t GROUP BY funnel_id
)
SELECT funnel_id, first_rev, last_rev,
       CASE WHEN first_rev <> 0 THEN CAST(last_rev - first_rev AS DOUBLE) / CAST(first_rev AS DOUBLE) END AS rev_change
FROM e WHERE n >= 2
