-- Channel table over all rows with display rounding (half to even).
WITH t AS (
    SELECT funnel_id, channel,
           CAST(coalesce(sum(visitors), 0) AS BIGINT) AS visitors,
           CAST(coalesce(sum(purchases), 0) AS BIGINT) AS purchases,
           CAST(coalesce(sum(revenue), 0) AS DECIMAL(28,4)) AS revenue,
           CAST(coalesce(sum(ad_spend), 0) AS DECIMAL(28,4)) AS ad_spend
    FROM funnel_weeks WHERE channel IS NOT NULL GROUP BY funnel_id, channel
)
SELECT funnel_id, channel, visitors, purchases, revenue, ad_spend,
       round_even(CASE WHEN visitors <> 0 THEN 100.0 * CAST(purchases AS DOUBLE) / CAST(visitors AS DOUBLE) END * 100, 0) / 100 AS cvr_pct,
       round_even(CASE WHEN purchases <> 0 THEN CAST(revenue AS DOUBLE) / CAST(purchases AS DOUBLE) END * 100, 0) / 100 AS aov,
       round_even(CASE WHEN ad_spend > 0 THEN CAST(revenue AS DOUBLE) / CAST(ad_spend AS DOUBLE) END * 10, 0) / 10 AS roas
FROM t
