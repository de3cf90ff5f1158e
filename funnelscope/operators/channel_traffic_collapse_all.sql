-- The traffic-collapse rule applied to every labelled channel of every funnel.
WITH wk AS (
    SELECT funnel_id, channel, week, CAST(coalesce(sum(visitors), 0) AS BIGINT) AS visitors
    FROM funnel_weeks WHERE channel IS NOT NULL GROUP BY funnel_id, channel, week
), e AS (
    SELECT funnel_id, channel, count(*) AS n,
           arg_min(visitors, week) AS first_visitors, arg_max(visitors, week) AS last_visitors
    FROM wk GROUP BY funnel_id, channel
), nw AS (
    SELECT funnel_id, CAST(count(DISTINCT week) AS BIGINT) AS n_weeks FROM funnel_weeks GROUP BY funnel_id
)
SELECT e.funnel_id, 'traffic_collapse' AS rule, CAST(NULL AS DATE) AS week, channel,
       CASE WHEN first_visitors <> 0 THEN CAST(last_visitors - first_visitors AS DOUBLE) / CAST(first_visitors AS DOUBLE) END AS value,
       CAST(0.8 AS DOUBLE) AS threshold, first_visitors, last_visitors, nw.n_weeks
FROM e JOIN nw ON nw.funnel_id = e.funnel_id
WHERE n >= 2 AND last_visitors * 5 < first_visitors * 4
