-- Weekly paid ROAS per funnel and channel, with the below-2x flag.
WITH t AS (
    SELECT funnel_id, week, channel,
           CAST(coalesce(sum(revenue), 0) AS DECIMAL(28,4)) AS revenue,
           CAST(coalesce(sum(ad_spend), 0) AS DECIMAL(28,4)) AS ad_spend
    FROM funnel_weeks WHERE channel IS NOT NULL AND ad_spend > 0
    GROUP BY funnel_id, week, channel
)
SELECT funnel_id, week, channel, revenue, ad_spend,
       CAST(revenue AS DOUBLE) / CAST(ad_spend AS DOUBLE) AS roas,
       CAST(revenue AS DOUBLE) / CAST(ad_spend AS DOUBLE) < 2 AS below_floor
FROM t
