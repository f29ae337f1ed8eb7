WITH f AS (
    SELECT string_split(line, '^A') AS p, line FROM beacon_lines
), ips AS (
    SELECT DISTINCT nullif(regexp_replace(p[1], '^\s+|\s+$', '', 'g'), '') AS ip
    FROM f
    WHERE NOT (regexp_full_match(line, '\s*') OR len(p) < 3)
), checked AS (
    SELECT ip,
           regexp_full_match(ip, '(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[1-9])(\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9][0-9]|[0-9])){3}') AS valid
    FROM ips WHERE ip IS NOT NULL
), numbered AS (
    SELECT ip, valid,
           CASE WHEN valid THEN CAST(split_part(ip, '.', 1) AS BIGINT) * 16777216
                              + CAST(split_part(ip, '.', 2) AS BIGINT) * 65536
                              + CAST(split_part(ip, '.', 3) AS BIGINT) * 256
                              + CAST(split_part(ip, '.', 4) AS BIGINT) END AS ip_num
    FROM checked
)
SELECT ip, valid, ip_num FROM numbered
