-- Week-ordered, zero-filled revenue series per funnel and channel.
WITH weeks AS (SELECT DISTINCT funnel_id, week FROM funnel_weeks),
channels AS (SELECT DISTINCT funnel_id, channel FROM funnel_weeks WHERE channel IS NOT NULL),
cells AS (
    SELECT funnel_id, week, channel, CAST(coalesce(sum(revenue), 0) AS DOUBLE) AS revenue
    FROM funnel_weeks WHERE channel IS NOT NULL GROUP BY funnel_id, week, channel
)
SELECT w.funnel_id, c.channel, list(w.week ORDER BY w.week) AS weeks,
       list(coalesce(x.revenue, 0.0) ORDER BY w.week) AS series
FROM weeks w JOIN channels c ON c.funnel_id = w.funnel_id
LEFT JOIN cells x ON x.funnel_id = w.funnel_id AND x.week = w.week AND x.channel = c.channel
GROUP BY w.funnel_id, c.channel
