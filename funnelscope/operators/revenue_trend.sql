-- Weekly revenue per funnel and exact channel label; absent pairs stay absent.
SELECT funnel_id, week, channel, CAST(coalesce(sum(revenue), 0) AS DECIMAL(28,4)) AS revenue
FROM funnel_weeks WHERE channel IS NOT NULL
GROUP BY funnel_id, week, channel
