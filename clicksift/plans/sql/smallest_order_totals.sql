SELECT CAST(pos AS INTEGER) AS pos, o_totalprice
FROM (SELECT o_totalprice, row_number() OVER (ORDER BY o_totalprice) AS pos
      FROM orders WHERE o_totalprice IS NOT NULL) AS t
WHERE pos <= 10
