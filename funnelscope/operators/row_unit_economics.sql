-- Every feed row with overall conversion, order value and ROAS (only with spend).
SELECT *,
       CASE WHEN visitors <> 0 THEN CAST(purchases AS DOUBLE) / CAST(visitors AS DOUBLE) END AS overall_cvr,
       CASE WHEN purchases <> 0 THEN CAST(revenue AS DOUBLE) / CAST(purchases AS DOUBLE) END AS aov,
       CASE WHEN ad_spend > 0 THEN CAST(revenue AS DOUBLE) / CAST(ad_spend AS DOUBLE) END AS roas
FROM funnel_weeks
