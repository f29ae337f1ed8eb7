WITH k AS (SELECT c_custkey AS key_custkey, row_number() OVER (ORDER BY c_custkey) AS pos FROM customer),
     b AS (SELECT c_custkey AS bal_custkey, c_acctbal,
                  row_number() OVER (ORDER BY c_acctbal DESC NULLS LAST, c_custkey ASC) AS pos
           FROM customer)
SELECT k.pos, k.key_custkey, b.bal_custkey, b.c_acctbal FROM k JOIN b ON k.pos = b.pos
