WITH s AS (SELECT string_split(line, chr(9)) AS f FROM shop_reviews),
     ok AS (SELECT f[1] AS shop_id, f[2] AS j FROM s WHERE len(f) = 2 AND json_valid(f[2])),
     parsed AS (SELECT shop_id,
                       from_json(j, '{"extInfoList": [{"title": "VARCHAR", "values": ["VARCHAR"]}]}') AS r
                FROM ok),
     blocks AS (SELECT shop_id, unnest(r.extInfoList) AS b FROM parsed)
SELECT shop_id, tag
FROM (SELECT shop_id, unnest(b."values") AS tag FROM blocks WHERE b.title = 'contentTags') AS t
WHERE tag IS NOT NULL
