WITH log AS (
    SELECT *, CASE WHEN json_valid(props) AND json_type(props, '$.k') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(props, '$.k') AS BIGINT) END AS k
    FROM (SELECT DISTINCT * FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL)
),
gaps AS (
    SELECT *, coalesce(ts - lag(ts) OVER (PARTITION BY user_id ORDER BY ts) > INTERVAL 30 MINUTE, true) AS starts
    FROM log
),
numbered AS (
    SELECT *, sum(CAST(starts AS INT)) OVER (PARTITION BY user_id ORDER BY ts) AS visit
    FROM gaps
),
placed AS (
    SELECT *,
        first_value(k) OVER visit_order AS visit_k,
        first_value(CAST(date_trunc('week', ts) AS DATE)) OVER visit_order AS week
    FROM numbered
    WINDOW visit_order AS (PARTITION BY user_id, visit ORDER BY ts, event_id NULLS LAST, k NULLS LAST)
)
SELECT week, CAST(visit_k AS VARCHAR) AS channel,
    count(DISTINCT (user_id, visit)) AS visitors,
    count(*) FILTER (event_type = 'view') AS product_views,
    count(*) FILTER (event_type = 'click') AS add_to_cart,
    count(*) FILTER (event_type = 'signup') AS checkout_starts,
    count(*) FILTER (event_type = 'purchase') AS purchases,
    CAST(coalesce(sum(CAST(value AS DECIMAL(18, 4))) FILTER (event_type = 'purchase'), 0) AS DECIMAL(18, 4)) AS revenue,
    CAST(0 AS DECIMAL(18, 4)) AS ad_spend
FROM placed
GROUP BY week, visit_k
