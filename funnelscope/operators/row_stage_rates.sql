-- Every feed row with its four stage-to-stage rates.
SELECT *,
       CASE WHEN visitors <> 0 THEN CAST(product_views AS DOUBLE) / CAST(visitors AS DOUBLE) END AS view_rate,
       CASE WHEN product_views <> 0 THEN CAST(add_to_cart AS DOUBLE) / CAST(product_views AS DOUBLE) END AS atc_rate,
       CASE WHEN add_to_cart <> 0 THEN CAST(checkout_starts AS DOUBLE) / CAST(add_to_cart AS DOUBLE) END AS checkout_rate,
       CASE WHEN checkout_starts <> 0 THEN CAST(purchases AS DOUBLE) / CAST(checkout_starts AS DOUBLE) END AS purchase_rate
FROM funnel_weeks
