-- Data lines written to each funnel's CSV file: one per feed row, repeats kept.
SELECT funnel_id, CAST(count(*) AS BIGINT) AS rows_written FROM funnel_weeks GROUP BY funnel_id
