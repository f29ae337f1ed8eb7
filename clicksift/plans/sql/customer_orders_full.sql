WITH a AS (SELECT c_custkey AS custkey, c_name FROM customer WHERE c_mktsegment = 'BUILDING'),
     b AS (SELECT o_custkey AS custkey, o_orderkey AS f_order FROM orders WHERE o_orderstatus = 'F'),
     u AS (SELECT o_custkey AS custkey, o_orderkey AS u_order FROM orders WHERE o_orderpriority = '1-URGENT'),
     ab AS (SELECT coalesce(a.custkey, b.custkey) AS custkey, a.c_name, b.f_order
            FROM a FULL JOIN b ON a.custkey = b.custkey)
SELECT coalesce(ab.custkey, u.custkey) AS custkey, ab.c_name, ab.f_order, u.u_order
FROM ab FULL JOIN u ON ab.custkey = u.custkey
