-- Paid week x channel ROAS grid per funnel, rounded to 1 place, gaps NULL.
WITH paid AS (SELECT * FROM funnel_weeks WHERE ad_spend > 0 AND channel IS NOT NULL),
weeks AS (SELECT DISTINCT funnel_id, week FROM paid),
channels AS (SELECT DISTINCT funnel_id, channel FROM paid),
cells AS (
    SELECT funnel_id, week, channel,
           round_even(CAST(coalesce(sum(revenue), 0) AS DOUBLE) / CAST(sum(ad_spend) AS DOUBLE) * 10, 0) / 10 AS roas
    FROM paid GROUP BY funnel_id, week, channel
)
SELECT w.funnel_id, w.week, c.channel, x.roas
FROM weeks w JOIN channels c ON c.funnel_id = w.funnel_id
LEFT JOIN cells x ON x.funnel_id = w.funnel_id AND x.week = w.week AND x.channel = c.channel
