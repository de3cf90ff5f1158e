-- The step losing the most visitors per funnel; the earliest step wins a tie.
WITH t AS (
    SELECT funnel_id,
           CAST(coalesce(sum(visitors), 0) AS BIGINT) AS s1,
           CAST(coalesce(sum(product_views), 0) AS BIGINT) AS s2,
           CAST(coalesce(sum(add_to_cart), 0) AS BIGINT) AS s3,
           CAST(coalesce(sum(checkout_starts), 0) AS BIGINT) AS s4,
           CAST(coalesce(sum(purchases), 0) AS BIGINT) AS s5
    FROM funnel_weeks GROUP BY funnel_id
), steps AS (
    SELECT funnel_id, 1 AS step_no, 'Visitors → Product Views' AS step, s1 AS from_n, s2 AS to_n FROM t
    UNION ALL SELECT funnel_id, 2, 'Product Views → Add to Cart', s2, s3 FROM t
    UNION ALL SELECT funnel_id, 3, 'Add to Cart → Checkout', s3, s4 FROM t
    UNION ALL SELECT funnel_id, 4, 'Checkout → Purchase', s4, s5 FROM t
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY funnel_id ORDER BY from_n - to_n DESC, step_no) AS r FROM steps
)
SELECT funnel_id, CAST(step_no AS INTEGER) AS step_no, step, from_n, to_n, from_n - to_n AS lost,
       CASE WHEN from_n <> 0 THEN CAST(from_n - to_n AS DOUBLE) / CAST(from_n AS DOUBLE) END AS drop_pct
FROM ranked WHERE r = 1
