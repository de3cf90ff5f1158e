-- First twelve rows per funnel in a fixed order, with all seven per-row rates.
WITH r AS (
    SELECT *, row_number() OVER (
        PARTITION BY funnel_id
        ORDER BY week NULLS FIRST, channel NULLS FIRST, visitors NULLS FIRST, product_views NULLS FIRST,
                 add_to_cart NULLS FIRST, checkout_starts NULLS FIRST, purchases NULLS FIRST,
                 revenue NULLS FIRST, ad_spend NULLS FIRST, batch_id NULLS FIRST, loaded_at NULLS FIRST) AS row_no
    FROM funnel_weeks
)
SELECT funnel_id, CAST(row_no AS INTEGER) AS row_no, week, channel, visitors, product_views, add_to_cart,
       checkout_starts, purchases, revenue, ad_spend,
       CASE WHEN visitors <> 0 THEN CAST(product_views AS DOUBLE) / CAST(visitors AS DOUBLE) END AS view_rate,
       CASE WHEN product_views <> 0 THEN CAST(add_to_cart AS DOUBLE) / CAST(product_views AS DOUBLE) END AS atc_rate,
       CASE WHEN add_to_cart <> 0 THEN CAST(checkout_starts AS DOUBLE) / CAST(add_to_cart AS DOUBLE) END AS checkout_rate,
       CASE WHEN checkout_starts <> 0 THEN CAST(purchases AS DOUBLE) / CAST(checkout_starts AS DOUBLE) END AS purchase_rate,
       CASE WHEN visitors <> 0 THEN CAST(purchases AS DOUBLE) / CAST(visitors AS DOUBLE) END AS overall_cvr,
       CASE WHEN purchases <> 0 THEN CAST(revenue AS DOUBLE) / CAST(purchases AS DOUBLE) END AS aov,
       CASE WHEN ad_spend > 0 THEN CAST(revenue AS DOUBLE) / CAST(ad_spend AS DOUBLE) END AS roas
FROM r WHERE row_no <= 12
