SELECT o.o_orderkey, c.c_custkey, c.c_name, n.n_name
FROM orders AS o
JOIN customer AS c ON o.o_custkey = c.c_custkey
JOIN nation AS n ON c.c_nationkey = n.n_nationkey
