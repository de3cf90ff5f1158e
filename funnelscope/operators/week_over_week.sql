-- Weekly totals with change against the previous observed week (current / previous - 1).
WITH t AS (
    SELECT funnel_id, week,
           CAST(coalesce(sum(revenue), 0) AS DECIMAL(28,4)) AS revenue,
           CAST(coalesce(sum(visitors), 0) AS BIGINT) AS visitors,
           CAST(coalesce(sum(purchases), 0) AS BIGINT) AS purchases,
           CAST(coalesce(sum(ad_spend), 0) AS DECIMAL(28,4)) AS ad_spend
    FROM funnel_weeks GROUP BY funnel_id, week
), w AS (
    SELECT *,
           CASE WHEN visitors <> 0 THEN CAST(purchases AS DOUBLE) / CAST(visitors AS DOUBLE) END AS cvr,
           CASE WHEN ad_spend <> 0 THEN CAST(revenue AS DOUBLE) / CAST(ad_spend AS DOUBLE) END AS roas
    FROM t
), l AS (
    SELECT *,
           lag(CAST(revenue AS DOUBLE)) OVER (PARTITION BY funnel_id ORDER BY week) AS p_rev,
           lag(cvr) OVER (PARTITION BY funnel_id ORDER BY week) AS p_cvr,
           lag(CAST(visitors AS DOUBLE)) OVER (PARTITION BY funnel_id ORDER BY week) AS p_vis
    FROM w
)
SELECT funnel_id, week, revenue, visitors, purchases, ad_spend, cvr, roas,
       CASE WHEN p_rev <> 0 THEN CAST(revenue AS DOUBLE) / p_rev - 1 END AS rev_wow,
       CASE WHEN p_cvr <> 0 THEN cvr / p_cvr - 1 END AS cvr_wow,
       CASE WHEN p_vis <> 0 THEN CAST(visitors AS DOUBLE) / p_vis - 1 END AS visitors_wow
FROM l
