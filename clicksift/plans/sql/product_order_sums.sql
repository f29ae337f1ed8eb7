WITH f AS (SELECT regexp_split_to_array(regexp_replace(line, '\s+$', ''), '\s+') AS f FROM order_lines),
     t AS (SELECT f[2] AS product_id, TRY_CAST(f[3] AS INTEGER) AS quantity, TRY_CAST(f[4] AS INTEGER) AS amount
           FROM f
           WHERE len(f) = 4
             AND regexp_full_match(f[3], '[+-]?[0-9]+') AND regexp_full_match(f[4], '[+-]?[0-9]+'))
SELECT product_id, CAST(sum(quantity) AS BIGINT) AS quantity, CAST(sum(amount) AS BIGINT) AS amount
FROM t WHERE quantity IS NOT NULL AND amount IS NOT NULL
GROUP BY product_id
