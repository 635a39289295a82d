WITH i AS (
  SELECT *,
         CASE WHEN begin LIKE '%:%' THEN CAST(split_part(begin, ':', 1) AS DOUBLE) * 3600 + CAST(split_part(begin, ':', 2) AS DOUBLE) * 60 + CAST(split_part(begin, ':', 3) AS DOUBLE) ELSE CAST(begin AS DOUBLE) END AS b,
         CASE WHEN "end" LIKE '%:%' THEN CAST(split_part("end", ':', 1) AS DOUBLE) * 3600 + CAST(split_part("end", ':', 2) AS DOUBLE) * 60 + CAST(split_part("end", ':', 3) AS DOUBLE) ELSE CAST("end" AS DOUBLE) END AS e
  FROM count_intervals WHERE file_kind = 'od'),
z AS (SELECT corridor_id, file_name, 'zone_od' AS kind, b, e, unnest(taz_relations) AS t FROM i),
r AS (SELECT corridor_id, file_name, 'od' AS kind, b, e, unnest(edge_relations) AS t FROM i)
SELECT corridor_id, file_name, kind, b AS "begin", e AS "end", [t.from_zone, t.to_zone] AS path,
       CAST(t.count AS DOUBLE) AS value FROM z WHERE t.count IS NOT NULL
UNION ALL
SELECT corridor_id, file_name, kind, b, e, [t.from_edge, t.to_edge], CAST(t.count AS DOUBLE)
FROM r WHERE t.count IS NOT NULL
