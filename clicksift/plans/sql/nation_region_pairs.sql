SELECT n_nationkey, n_name, r_regionkey, r_name FROM nation CROSS JOIN region
