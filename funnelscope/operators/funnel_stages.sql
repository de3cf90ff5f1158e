-- Five stage totals per funnel, each as a share of the stage before.
WITH t AS (
    SELECT funnel_id,
           CAST(coalesce(sum(visitors), 0) AS BIGINT) AS s1,
           CAST(coalesce(sum(product_views), 0) AS BIGINT) AS s2,
           CAST(coalesce(sum(add_to_cart), 0) AS BIGINT) AS s3,
           CAST(coalesce(sum(checkout_starts), 0) AS BIGINT) AS s4,
           CAST(coalesce(sum(purchases), 0) AS BIGINT) AS s5
    FROM funnel_weeks GROUP BY funnel_id
)
SELECT funnel_id, 1 AS stage_no, 'Visitors' AS stage, s1 AS total, 1.0 AS pct_of_previous FROM t
UNION ALL
SELECT funnel_id, 2, 'Product Views', s2, CASE WHEN s1 <> 0 THEN CAST(s2 AS DOUBLE) / s1 END FROM t
UNION ALL
SELECT funnel_id, 3, 'Add to Cart', s3, CASE WHEN s2 <> 0 THEN CAST(s3 AS DOUBLE) / s2 END FROM t
UNION ALL
SELECT funnel_id, 4, 'Checkout', s4, CASE WHEN s3 <> 0 THEN CAST(s4 AS DOUBLE) / s3 END FROM t
UNION ALL
SELECT funnel_id, 5, 'Purchase', s5, CASE WHEN s4 <> 0 THEN CAST(s5 AS DOUBLE) / s4 END FROM t
