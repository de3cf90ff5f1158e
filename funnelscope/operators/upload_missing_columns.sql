-- Required columns each upload's header lacks, by exact name.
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
)
SELECT upload_id, r AS column_name FROM heads, unnest(['ad_spend','add_to_cart','channel','checkout_starts','product_views','purchases','revenue','visitors','week']) AS t(r)
WHERE list_position(names, r) IS NULL
