WITH a AS (SELECT c_custkey AS custkey, c_name FROM customer WHERE c_mktsegment = 'BUILDING'),
     b AS (SELECT o_custkey AS custkey, o_orderkey AS f_order FROM orders WHERE o_orderstatus = 'F'),
     u AS (SELECT o_custkey AS custkey, o_orderkey AS u_order FROM orders WHERE o_orderpriority = '1-URGENT')
SELECT a.custkey AS custkey, a.c_name, b.f_order, u.u_order
FROM a LEFT JOIN b ON a.custkey = b.custkey LEFT JOIN u ON a.custkey = u.custkey
