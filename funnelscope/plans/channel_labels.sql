-- Revenue, conversion and paid ROAS of each funnel's channels as display strings.
WITH c AS (
    SELECT funnel_id, channel,
           CAST(coalesce(sum(visitors), 0) AS BIGINT) AS visitors,
           CAST(coalesce(sum(purchases), 0) AS BIGINT) AS purchases,
           CAST(coalesce(sum(revenue), 0) AS DECIMAL(28,4)) AS revenue
    FROM funnel_weeks WHERE channel IS NOT NULL GROUP BY funnel_id, channel
), p AS (
    SELECT funnel_id, channel, CAST(coalesce(sum(revenue), 0) AS DOUBLE) / CAST(sum(ad_spend) AS DOUBLE) AS roas
    FROM funnel_weeks WHERE channel IS NOT NULL AND ad_spend > 0 GROUP BY funnel_id, channel
)
SELECT c.funnel_id, c.channel,
       '$' || format('{:,}', CAST(round_even(c.revenue, 0) AS HUGEINT)) AS revenue_label,
       CASE WHEN visitors <> 0
            THEN printf('%.1f', round_even(100.0 * CAST(purchases AS DOUBLE) / CAST(visitors AS DOUBLE) * 10, 0) / 10) || '%'
       END AS cvr_label,
       printf('%.1f', round_even(p.roas * 10, 0) / 10) || 'x' AS roas_label
FROM c LEFT JOIN p ON p.funnel_id = c.funnel_id AND p.channel = c.channel
