-- Distinct week dates and first and last week per funnel.
SELECT funnel_id, CAST(count(DISTINCT week) AS BIGINT) AS n_weeks, min(week) AS first_week, max(week) AS last_week
FROM funnel_weeks
GROUP BY funnel_id
