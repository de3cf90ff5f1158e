-- The feed as it stands: newest delivery per funnel-week, identical rows once.
WITH best AS (
    SELECT funnel_id, week, arg_max(batch_id, (loaded_at, batch_id)) AS batch_id
    FROM funnel_weeks GROUP BY funnel_id, week
)
SELECT DISTINCT f.*
FROM funnel_weeks f JOIN best b ON b.funnel_id = f.funnel_id AND b.week = f.week AND b.batch_id = f.batch_id
