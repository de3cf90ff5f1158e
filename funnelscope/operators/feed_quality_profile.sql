-- Counts of data faults in each funnel's connector rows.
WITH d AS (
    SELECT funnel_id, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM funnel_weeks) GROUP BY funnel_id
), rs AS (
    SELECT funnel_id, count(*) AS restated_weeks FROM (
        SELECT funnel_id, week FROM funnel_weeks GROUP BY funnel_id, week HAVING count(DISTINCT batch_id) > 1
    ) GROUP BY funnel_id
), c AS (
    SELECT funnel_id, count(*) AS n_rows,
           count(*) FILTER (WHERE channel IS NULL) AS null_channel_rows,
           count(*) FILTER (WHERE visitors IS NULL OR product_views IS NULL OR add_to_cart IS NULL
                            OR checkout_starts IS NULL OR purchases IS NULL OR revenue IS NULL OR ad_spend IS NULL)
               AS null_measure_rows,
           count(*) FILTER (WHERE coalesce(visitors < 0, false) OR coalesce(product_views < 0, false)
                            OR coalesce(add_to_cart < 0, false) OR coalesce(checkout_starts < 0, false)
                            OR coalesce(purchases < 0, false) OR coalesce(revenue < 0, false)
                            OR coalesce(ad_spend < 0, false)) AS negative_rows,
           count(*) FILTER (WHERE coalesce(product_views > visitors, false) OR coalesce(add_to_cart > product_views, false)
                            OR coalesce(checkout_starts > add_to_cart, false)
                            OR coalesce(purchases > checkout_starts, false)) AS rising_stage_rows,
           count(*) FILTER (WHERE visitors = 0) AS zero_visitor_rows,
           count(*) FILTER (WHERE epoch_us(loaded_at) > (CAST(epoch(CAST(week AS TIMESTAMP)) AS BIGINT) + 21 * 86400) * 1000000)
               AS late_rows
    FROM funnel_weeks GROUP BY funnel_id
)
SELECT c.funnel_id, CAST(n_rows AS BIGINT) AS n_rows, CAST(n_rows - n_distinct AS BIGINT) AS repeated_rows,
       CAST(coalesce(restated_weeks, 0) AS BIGINT) AS restated_weeks,
       CAST(null_channel_rows AS BIGINT) AS null_channel_rows, CAST(null_measure_rows AS BIGINT) AS null_measure_rows,
       CAST(negative_rows AS BIGINT) AS negative_rows, CAST(rising_stage_rows AS BIGINT) AS rising_stage_rows,
       CAST(zero_visitor_rows AS BIGINT) AS zero_visitor_rows, CAST(late_rows AS BIGINT) AS late_rows
FROM c JOIN d ON d.funnel_id = c.funnel_id LEFT JOIN rs ON rs.funnel_id = c.funnel_id
