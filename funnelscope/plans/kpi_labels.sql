-- The five period totals of each funnel as display strings.
WITH t AS (
    SELECT funnel_id,
           CAST(coalesce(sum(revenue), 0) AS DECIMAL(28,4)) AS revenue,
           CAST(coalesce(sum(visitors), 0) AS BIGINT) AS visitors,
           CAST(coalesce(sum(purchases), 0) AS BIGINT) AS purchases,
           CAST(coalesce(sum(ad_spend), 0) AS DECIMAL(28,4)) AS ad_spend
    FROM funnel_weeks GROUP BY funnel_id
), k AS (
    SELECT *,
           CASE WHEN visitors <> 0 THEN CAST(purchases AS DOUBLE) / CAST(visitors AS DOUBLE) END AS cvr,
           CASE WHEN ad_spend > 0 THEN CAST(revenue AS DOUBLE) / CAST(ad_spend AS DOUBLE) ELSE 0.0 END AS roas
    FROM t
)
SELECT funnel_id, 'revenue' AS metric, '$' || format('{:,}', CAST(round_even(revenue, 0) AS HUGEINT)) AS label FROM k
UNION ALL SELECT funnel_id, 'visitors', format('{:,}', visitors) FROM k
UNION ALL SELECT funnel_id, 'purchases', format('{:,}', purchases) FROM k
UNION ALL SELECT funnel_id, 'cvr', printf('%.2f', round_even(cvr * 100 * 100, 0) / 100) || '%' FROM k
UNION ALL SELECT funnel_id, 'blended_roas', printf('%.1f', round_even(roas * 10, 0) / 10) || 'x' FROM k
