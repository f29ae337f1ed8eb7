SELECT l_suppkey, sum(m) AS total
FROM (
    SELECT l_suppkey, greatest(0.0, max(l_quantity)) AS m
    FROM lineitem
    WHERE l_suppkey IS NOT NULL AND l_shipdate IS NOT NULL AND l_quantity IS NOT NULL
    GROUP BY l_suppkey, year(l_shipdate), month(l_shipdate)
) AS b
GROUP BY l_suppkey
