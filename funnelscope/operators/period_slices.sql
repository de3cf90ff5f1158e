-- Rows of each funnel's first two and last two distinct weeks, labelled early and late.
WITH wk AS (SELECT DISTINCT funnel_id, week FROM funnel_weeks),
r AS (
    SELECT funnel_id, week,
           row_number() OVER (PARTITION BY funnel_id ORDER BY week) AS a,
           row_number() OVER (PARTITION BY funnel_id ORDER BY week DESC) AS d
    FROM wk
), s AS (
    SELECT funnel_id, week, 'early' AS period FROM r WHERE a <= 2
    UNION ALL SELECT funnel_id, week, 'late' FROM r WHERE d <= 2
)
SELECT f.*, s.period FROM funnel_weeks f JOIN s ON s.funnel_id = f.funnel_id AND s.week = f.week
