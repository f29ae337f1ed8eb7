SELECT l_suppkey, count(*) AS items
FROM lineitem
GROUP BY l_suppkey
