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
, ranges AS (
    SELECT coalesce(lag(ip_end) OVER (ORDER BY ip_end) + 1, 0) AS ip_start, ip_end, country, province, city
    FROM ip_city_ranges
), located AS (
    SELECT g.file_name, g.ip, g.ts_ms,
           CASE WHEN regexp_full_match(g.ip, '(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[1-9])(\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])){3}')
                THEN CAST(split_part(g.ip, '.', 1) AS BIGINT) * 16777216
                   + CAST(split_part(g.ip, '.', 2) AS BIGINT) * 65536
                   + CAST(split_part(g.ip, '.', 3) AS BIGINT) * 256
                   + CAST(split_part(g.ip, '.', 4) AS BIGINT) END AS ip_num
    FROM g
)
SELECT l.file_name, l.ip, l.ts_ms,
       coalesce(nullif(r.country, ''), 'unknown') AS country,
       coalesce(nullif(r.province, ''), 'unknown') AS province,
       coalesce(nullif(r.city, ''), 'unknown') AS city
FROM located AS l LEFT JOIN ranges AS r ON l.ip_num BETWEEN r.ip_start AND r.ip_end
