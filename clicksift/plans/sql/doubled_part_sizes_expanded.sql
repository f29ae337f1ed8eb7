SELECT p_partkey, x, CAST(v AS INTEGER) AS v
FROM (SELECT p_partkey, CAST(2 * p_size AS INTEGER) AS x FROM part WHERE p_size IS NOT NULL) AS d,
     LATERAL (SELECT unnest(range(x, 21)) AS v) AS r
WHERE x > 10 AND x <= 20
