SELECT CAST(pos AS INTEGER) AS pos, o_orderkey, o_orderdate
FROM (SELECT o_orderkey, o_orderdate,
             row_number() OVER (ORDER BY o_orderdate ASC NULLS LAST, o_orderkey ASC) AS pos
      FROM orders) AS t
WHERE pos <= 10
