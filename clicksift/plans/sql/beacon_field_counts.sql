WITH s AS (SELECT regexp_replace(line, '(\^A)+$', '') AS t FROM beacon_lines)
SELECT CAST(CASE WHEN t = '' THEN 0 ELSE len(string_split(t, '^A')) END AS INTEGER) AS fields,
       count(*) AS lines
FROM s
GROUP BY 1
