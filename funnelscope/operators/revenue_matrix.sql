-- Full week x channel revenue grid per funnel, missing cells 0.
WITH weeks AS (SELECT DISTINCT funnel_id, week FROM funnel_weeks),
channels AS (SELECT DISTINCT funnel_id, channel FROM funnel_weeks WHERE channel IS NOT NULL),
cells AS (
    SELECT funnel_id, week, channel, CAST(coalesce(sum(revenue), 0) AS DECIMAL(28,4)) AS revenue
    FROM funnel_weeks WHERE channel IS NOT NULL GROUP BY funnel_id, week, channel
)
SELECT w.funnel_id, w.week, c.channel, coalesce(x.revenue, CAST(0 AS DECIMAL(28,4))) AS revenue
FROM weeks w JOIN channels c ON c.funnel_id = w.funnel_id
LEFT JOIN cells x ON x.funnel_id = w.funnel_id AND x.week = w.week AND x.channel = c.channel
