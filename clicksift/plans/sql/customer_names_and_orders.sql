WITH k AS (SELECT c_custkey AS custkey FROM customer WHERE c_custkey IS NOT NULL
           UNION SELECT o_custkey FROM orders WHERE o_custkey IS NOT NULL),
     n AS (SELECT c_custkey AS custkey, list_sort(list(c_name) FILTER (WHERE c_name IS NOT NULL)) AS names
           FROM customer GROUP BY c_custkey),
     o AS (SELECT o_custkey AS custkey, list_sort(list(o_orderkey) FILTER (WHERE o_orderkey IS NOT NULL)) AS order_keys
           FROM orders GROUP BY o_custkey)
SELECT k.custkey, coalesce(n.names, []::VARCHAR[]) AS names, coalesce(o.order_keys, []::BIGINT[]) AS order_keys
FROM k LEFT JOIN n ON k.custkey = n.custkey LEFT JOIN o ON k.custkey = o.custkey
