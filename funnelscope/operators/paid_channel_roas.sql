-- Paid-row ROAS per funnel and exact channel label, unrounded.
WITH t AS (
    SELECT funnel_id, channel,
           CAST(coalesce(sum(revenue), 0) AS DECIMAL(28,4)) AS revenue,
           CAST(coalesce(sum(ad_spend), 0) AS DECIMAL(28,4)) AS ad_spend
    FROM funnel_weeks WHERE channel IS NOT NULL AND ad_spend > 0 GROUP BY funnel_id, channel
)
SELECT funnel_id, channel, revenue, ad_spend, CAST(revenue AS DOUBLE) / CAST(ad_spend AS DOUBLE) AS roas FROM t
