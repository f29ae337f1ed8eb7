SELECT count(*) AS rows, sum(l_quantity) AS qty_sum, sum(l_extendedprice) AS price_sum
FROM lineitem
