SELECT l_returnflag, sum(l_quantity) AS qty_sum, count(l_quantity) AS qty_count
FROM lineitem
GROUP BY l_returnflag
