-- Per advertiser and exact channel label across all its funnels.
WITH t AS (
    SELECT account_id, channel, CAST(count(DISTINCT funnel_id) AS BIGINT) AS n_funnels,
           CAST(coalesce(sum(visitors), 0) AS BIGINT) AS visitors,
           CAST(coalesce(sum(purchases), 0) AS BIGINT) AS purchases,
           CAST(coalesce(sum(revenue), 0) AS DECIMAL(28,4)) AS revenue,
           CAST(coalesce(sum(ad_spend), 0) AS DECIMAL(28,4)) AS ad_spend
    FROM funnel_weeks WHERE channel IS NOT NULL GROUP BY account_id, channel
)
SELECT account_id, channel, n_funnels, visitors, purchases, revenue, ad_spend,
       CASE WHEN visitors <> 0 THEN 100.0 * CAST(purchases AS DOUBLE) / CAST(visitors AS DOUBLE) END AS cvr_pct,
       CASE WHEN ad_spend > 0 THEN CAST(revenue AS DOUBLE) / CAST(ad_spend AS DOUBLE) END AS roas
FROM t
