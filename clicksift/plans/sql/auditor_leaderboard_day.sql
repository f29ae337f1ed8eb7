WITH newest AS (
    SELECT row_key, arg_max(value, version) AS value
    FROM auditor_cells
    WHERE family = 'info' AND qualifier = 'person_bc_amt'
    GROUP BY row_key, family, qualifier
), parts AS (
    SELECT string_split(row_key, '_') AS p, value FROM newest
), amounts AS (
    SELECT p[1] AS auditor, CAST(trunc(TRY_CAST(trim(value) AS DECIMAL(38, 9))) AS BIGINT) AS amount
    FROM parts
    WHERE len(p) = 3 AND p[2] = '20240229' AND p[3] = 'review' AND p[1] <> ''
      AND TRY_CAST(trim(value) AS DECIMAL(38, 9)) IS NOT NULL
), board AS (
    SELECT auditor, amount FROM amounts
    UNION ALL
    SELECT 'all', CAST(coalesce(sum(amount), 0) AS BIGINT) FROM amounts
)
SELECT auditor, amount, CAST(row_number() OVER (ORDER BY amount DESC, auditor ASC) AS INTEGER) AS rank
FROM board
