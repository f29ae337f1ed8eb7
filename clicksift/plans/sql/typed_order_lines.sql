WITH f AS (SELECT regexp_split_to_array(regexp_replace(line, '\s+$', ''), '\s+') AS f FROM order_lines)
SELECT f[1] AS order_id, f[2] AS product_id,
       TRY_CAST(f[3] AS INTEGER) AS quantity, TRY_CAST(f[4] AS INTEGER) AS amount
FROM f
WHERE len(f) = 4
  AND regexp_full_match(f[3], '[+-]?[0-9]+') AND regexp_full_match(f[4], '[+-]?[0-9]+')
  AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL AND TRY_CAST(f[4] AS INTEGER) IS NOT NULL
