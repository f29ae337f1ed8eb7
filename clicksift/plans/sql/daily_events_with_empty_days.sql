WITH f AS (
    SELECT file_name, line, string_split(line, '^A') AS p FROM beacon_lines
), e AS (
    SELECT file_name,
           regexp_replace(p[1], '^\s+|\s+$', '', 'g') AS ip_text,
           regexp_replace(p[2], '^\s+|\s+$', '', 'g') AS t,
           (regexp_full_match(line, '\s*') OR len(p) < 3) AS bad
    FROM f
), g AS (
    SELECT file_name, nullif(ip_text, '') AS ip,
           TRY_CAST(split_part(t, '.', 1) AS BIGINT) * 1000
             + CAST(rpad(CASE WHEN contains(t, '.') THEN split_part(t, '.', 2) ELSE '' END, 3, '0') AS BIGINT) AS ts_ms
    FROM e
    WHERE NOT bad AND regexp_full_match(t, '[0-9]+(\.[0-9]+)?')
), good AS (
    SELECT file_name, ip, ts_ms,
           DATE '1970-01-01' + CAST(floor((ts_ms + 28800000) / 86400000) AS INTEGER) AS day
    FROM g WHERE ts_ms IS NOT NULL
)
SELECT CAST(s.day AS DATE) AS day, coalesce(c.events, 0) AS events
FROM (SELECT unnest(generate_series(DATE '2023-12-20', DATE '2024-03-10', INTERVAL 1 DAY)) AS day) AS s
LEFT JOIN (SELECT day, count(*) AS events FROM good GROUP BY day) AS c ON CAST(s.day AS DATE) = c.day
