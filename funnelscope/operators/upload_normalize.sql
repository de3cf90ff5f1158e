-- Typed weekly funnel rows of every valid upload.
WITH hdr AS (
    SELECT upload_id, funnel_id,
           CASE WHEN starts_with(header, chr(65279)) THEN substring(header, 2) ELSE header END AS h0
    FROM uploads
), heads AS (
    SELECT upload_id, funnel_id,
           list_transform(
               regexp_extract_all(',' || CASE WHEN ends_with(h0, chr(13)) THEN substring(h0, 1, length(h0) - 1) ELSE h0 END,
                                  ',("(?:[^"]|"")*"|[^,]*)', 1),
               lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                         THEN replace(substring(x, 2, length(x) - 2), '""', '"') ELSE x END) AS names
    FROM hdr
), lines AS (
    SELECT upload_id, line_no,
           list_transform(
               regexp_extract_all(',' || l0, ',("(?:[^"]|"")*"|[^,]*)', 1),
               lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                         THEN replace(substring(x, 2, length(x) - 2), '""', '"') ELSE x END) AS f
    FROM (SELECT upload_id, line_no,
                 CASE WHEN ends_with(line, chr(13)) THEN substring(line, 1, length(line) - 1) ELSE line END AS l0
          FROM upload_lines)
    WHERE l0 <> ''
), scan AS (
    SELECT l.upload_id, CAST(l.line_no AS INTEGER) AS line_no,
           nullif(f[list_position(names, 'week')], '') AS week,
           nullif(f[list_position(names, 'channel')], '') AS channel,
           nullif(f[list_position(names, 'visitors')], '') AS visitors,
           nullif(f[list_position(names, 'product_views')], '') AS product_views,
           nullif(f[list_position(names, 'add_to_cart')], '') AS add_to_cart,
           nullif(f[list_position(names, 'checkout_starts')], '') AS checkout_starts,
           nullif(f[list_position(names, 'purchases')], '') AS purchases,
           nullif(f[list_position(names, 'revenue')], '') AS revenue,
           nullif(f[list_position(names, 'ad_spend')], '') AS ad_spend
    FROM lines l JOIN heads h ON h.upload_id = l.upload_id
), counts AS (
    SELECT upload_id,
           count(*) FILTER (WHERE NOT coalesce(regexp_full_match(visitors, '[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)([eE][+-]?[0-9]+)?'), false)) AS bad_visitors,
           count(*) FILTER (WHERE TRY_CAST(visitors AS DOUBLE) < 0) AS neg_visitors,
           count(*) FILTER (WHERE NOT coalesce(regexp_full_match(product_views, '[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)([eE][+-]?[0-9]+)?'), false)) AS bad_product_views,
           count(*) FILTER (WHERE TRY_CAST(product_views AS DOUBLE) < 0) AS neg_product_views,
           count(*) FILTER (WHERE NOT coalesce(regexp_full_match(add_to_cart, '[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)([eE][+-]?[0-9]+)?'), false)) AS bad_add_to_cart,
           count(*) FILTER (WHERE TRY_CAST(add_to_cart AS DOUBLE) < 0) AS neg_add_to_cart,
           count(*) FILTER (WHERE NOT coalesce(regexp_full_match(checkout_starts, '[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)([eE][+-]?[0-9]+)?'), false)) AS bad_checkout_starts,
           count(*) FILTER (WHERE TRY_CAST(checkout_starts AS DOUBLE) < 0) AS neg_checkout_starts,
           count(*) FILTER (WHERE NOT coalesce(regexp_full_match(purchases, '[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)([eE][+-]?[0-9]+)?'), false)) AS bad_purchases,
           count(*) FILTER (WHERE TRY_CAST(purchases AS DOUBLE) < 0) AS neg_purchases,
           count(*) FILTER (WHERE NOT coalesce(regexp_full_match(revenue, '[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)([eE][+-]?[0-9]+)?'), false)) AS bad_revenue,
           count(*) FILTER (WHERE TRY_CAST(revenue AS DOUBLE) < 0) AS neg_revenue,
           count(*) FILTER (WHERE NOT coalesce(regexp_full_match(ad_spend, '[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)([eE][+-]?[0-9]+)?'), false)) AS bad_ad_spend,
           count(*) FILTER (WHERE TRY_CAST(ad_spend AS DOUBLE) < 0) AS neg_ad_spend,
           count(*) FILTER (WHERE NOT coalesce(((regexp_full_match(week, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') AND try_strptime(week, '%Y-%m-%d') IS NOT NULL) OR (regexp_full_match(week, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') AND try_strptime(week, '%Y/%m/%d') IS NOT NULL) OR (regexp_full_match(week, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND try_strptime(week, '%m/%d/%Y') IS NOT NULL)), false)) AS bad_week
    FROM scan GROUP BY upload_id
), checks AS (
    SELECT h.upload_id, h.names,

           coalesce(c.bad_visitors, 0) AS bad_visitors, coalesce(c.neg_visitors, 0) AS neg_visitors,
           coalesce(c.bad_product_views, 0) AS bad_product_views, coalesce(c.neg_product_views, 0) AS neg_product_views,
           coalesce(c.bad_add_to_cart, 0) AS bad_add_to_cart, coalesce(c.neg_add_to_cart, 0) AS neg_add_to_cart,
           coalesce(c.bad_checkout_starts, 0) AS bad_checkout_starts, coalesce(c.neg_checkout_starts, 0) AS neg_checkout_starts,
           coalesce(c.bad_purchases, 0) AS bad_purchases, coalesce(c.neg_purchases, 0) AS neg_purchases,
           coalesce(c.bad_revenue, 0) AS bad_revenue, coalesce(c.neg_revenue, 0) AS neg_revenue,
           coalesce(c.bad_ad_spend, 0) AS bad_ad_spend, coalesce(c.neg_ad_spend, 0) AS neg_ad_spend,
           coalesce(c.bad_week, 0) AS bad_week
    FROM heads h LEFT JOIN counts c ON c.upload_id = h.upload_id
), errs AS (
SELECT upload_id, 0 AS o, 'missing_column' AS rule, 'ad_spend' AS column_name, CAST(NULL AS BIGINT) AS bad_count FROM checks WHERE NOT list_position(names, 'ad_spend') IS NOT NULL
UNION ALL
SELECT upload_id, 1 AS o, 'missing_column' AS rule, 'add_to_cart' AS column_name, CAST(NULL AS BIGINT) AS bad_count FROM checks WHERE NOT list_position(names, 'add_to_cart') IS NOT NULL
UNION ALL
SELECT upload_id, 2 AS o, 'missing_column' AS rule, 'channel' AS column_name, CAST(NULL AS BIGINT) AS bad_count FROM checks WHERE NOT list_position(names, 'channel') IS NOT NULL
UNION ALL
SELECT upload_id, 3 AS o, 'missing_column' AS rule, 'checkout_starts' AS column_name, CAST(NULL AS BIGINT) AS bad_count FROM checks WHERE NOT list_position(names, 'checkout_starts') IS NOT NULL
UNION ALL
SELECT upload_id, 4 AS o, 'missing_column' AS rule, 'product_views' AS column_name, CAST(NULL AS BIGINT) AS bad_count FROM checks WHERE NOT list_position(names, 'product_views') IS NOT NULL
UNION ALL
SELECT upload_id, 5 AS o, 'missing_column' AS rule, 'purchases' AS column_name, CAST(NULL AS BIGINT) AS bad_count FROM checks WHERE NOT list_position(names, 'purchases') IS NOT NULL
UNION ALL
SELECT upload_id, 6 AS o, 'missing_column' AS rule, 'revenue' AS column_name, CAST(NULL AS BIGINT) AS bad_count FROM checks WHERE NOT list_position(names, 'revenue') IS NOT NULL
UNION ALL
SELECT upload_id, 7 AS o, 'missing_column' AS rule, 'visitors' AS column_name, CAST(NULL AS BIGINT) AS bad_count FROM checks WHERE NOT list_position(names, 'visitors') IS NOT NULL
UNION ALL
SELECT upload_id, 8 AS o, 'missing_column' AS rule, 'week' AS column_name, CAST(NULL AS BIGINT) AS bad_count FROM checks WHERE NOT list_position(names, 'week') IS NOT NULL
UNION ALL
SELECT upload_id, 100, CASE WHEN bad_visitors > 0 THEN 'non_numeric' ELSE 'negative' END, 'visitors', CAST(CASE WHEN bad_visitors > 0 THEN bad_visitors ELSE neg_visitors END AS BIGINT) FROM checks WHERE list_position(names, 'visitors') IS NOT NULL AND (bad_visitors > 0 OR neg_visitors > 0)
UNION ALL
SELECT upload_id, 101, CASE WHEN bad_product_views > 0 THEN 'non_numeric' ELSE 'negative' END, 'product_views', CAST(CASE WHEN bad_product_views > 0 THEN bad_product_views ELSE neg_product_views END AS BIGINT) FROM checks WHERE list_position(names, 'product_views') IS NOT NULL AND (bad_product_views > 0 OR neg_product_views > 0)
UNION ALL
SELECT upload_id, 102, CASE WHEN bad_add_to_cart > 0 THEN 'non_numeric' ELSE 'negative' END, 'add_to_cart', CAST(CASE WHEN bad_add_to_cart > 0 THEN bad_add_to_cart ELSE neg_add_to_cart END AS BIGINT) FROM checks WHERE list_position(names, 'add_to_cart') IS NOT NULL AND (bad_add_to_cart > 0 OR neg_add_to_cart > 0)
UNION ALL
SELECT upload_id, 103, CASE WHEN bad_checkout_starts > 0 THEN 'non_numeric' ELSE 'negative' END, 'checkout_starts', CAST(CASE WHEN bad_checkout_starts > 0 THEN bad_checkout_starts ELSE neg_checkout_starts END AS BIGINT) FROM checks WHERE list_position(names, 'checkout_starts') IS NOT NULL AND (bad_checkout_starts > 0 OR neg_checkout_starts > 0)
UNION ALL
SELECT upload_id, 104, CASE WHEN bad_purchases > 0 THEN 'non_numeric' ELSE 'negative' END, 'purchases', CAST(CASE WHEN bad_purchases > 0 THEN bad_purchases ELSE neg_purchases END AS BIGINT) FROM checks WHERE list_position(names, 'purchases') IS NOT NULL AND (bad_purchases > 0 OR neg_purchases > 0)
UNION ALL
SELECT upload_id, 105, CASE WHEN bad_revenue > 0 THEN 'non_numeric' ELSE 'negative' END, 'revenue', CAST(CASE WHEN bad_revenue > 0 THEN bad_revenue ELSE neg_revenue END AS BIGINT) FROM checks WHERE list_position(names, 'revenue') IS NOT NULL AND (bad_revenue > 0 OR neg_revenue > 0)
UNION ALL
SELECT upload_id, 106, CASE WHEN bad_ad_spend > 0 THEN 'non_numeric' ELSE 'negative' END, 'ad_spend', CAST(CASE WHEN bad_ad_spend > 0 THEN bad_ad_spend ELSE neg_ad_spend END AS BIGINT) FROM checks WHERE list_position(names, 'ad_spend') IS NOT NULL AND (bad_ad_spend > 0 OR neg_ad_spend > 0)
UNION ALL
SELECT upload_id, 200, 'bad_date', 'week', CAST(bad_week AS BIGINT) FROM checks WHERE list_position(names, 'week') IS NOT NULL AND bad_week > 0
), typed AS (
    SELECT s.upload_id, u.funnel_id, s.line_no, CAST(CASE WHEN regexp_full_match(week, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN try_strptime(week, '%Y-%m-%d') WHEN regexp_full_match(week, '[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}') THEN try_strptime(week, '%Y/%m/%d') WHEN regexp_full_match(week, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN try_strptime(week, '%m/%d/%Y') END AS DATE) AS week, s.channel,
           CAST(round_even(TRY_CAST(s.visitors AS DECIMAL(38,18)), 0) AS BIGINT) AS visitors,
           CAST(round_even(TRY_CAST(s.product_views AS DECIMAL(38,18)), 0) AS BIGINT) AS product_views,
           CAST(round_even(TRY_CAST(s.add_to_cart AS DECIMAL(38,18)), 0) AS BIGINT) AS add_to_cart,
           CAST(round_even(TRY_CAST(s.checkout_starts AS DECIMAL(38,18)), 0) AS BIGINT) AS checkout_starts,
           CAST(round_even(TRY_CAST(s.purchases AS DECIMAL(38,18)), 0) AS BIGINT) AS purchases,
           CAST(round(TRY_CAST(s.revenue AS DECIMAL(38,18)), 4) AS DECIMAL(18,4)) AS revenue,
           CAST(round(TRY_CAST(s.ad_spend AS DECIMAL(38,18)), 4) AS DECIMAL(18,4)) AS ad_spend
    FROM scan s JOIN uploads u ON u.upload_id = s.upload_id
    WHERE s.upload_id NOT IN (SELECT upload_id FROM errs)
)
SELECT upload_id, funnel_id, line_no, week, channel, visitors, product_views, add_to_cart, checkout_starts, purchases, revenue, ad_spend FROM typed
