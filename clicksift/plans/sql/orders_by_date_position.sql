SELECT o_orderkey, o_orderdate,
       row_number() OVER (ORDER BY o_orderdate ASC NULLS LAST, o_orderkey ASC) AS pos
FROM orders
