WITH i AS (
  SELECT corridor_id, file_name, file_kind,
         CASE WHEN begin LIKE '%:%' THEN CAST(split_part(begin, ':', 1) AS DOUBLE) * 3600 + CAST(split_part(begin, ':', 2) AS DOUBLE) * 60 + CAST(split_part(begin, ':', 3) AS DOUBLE) ELSE CAST(begin AS DOUBLE) END AS b,
         CASE WHEN "end" LIKE '%:%' THEN CAST(split_part("end", ':', 1) AS DOUBLE) * 3600 + CAST(split_part("end", ':', 2) AS DOUBLE) * 60 + CAST(split_part("end", ':', 3) AS DOUBLE) ELSE CAST("end" AS DOUBLE) END AS e,
         unnest(edge_relations) AS r
  FROM count_intervals WHERE file_kind IN ('turn', 'ratio'))
SELECT corridor_id, file_name, CASE WHEN file_kind = 'turn' THEN 'turn' ELSE 'ratio' END AS kind,
       b AS "begin", e AS "end",
       CASE WHEN r.via IS NULL THEN [r.from_edge, r.to_edge] ELSE [r.from_edge, r.via, r.to_edge] END AS path,
       CAST(CASE WHEN file_kind = 'turn' THEN r.count ELSE r.probability END AS DOUBLE) AS value
FROM i
WHERE (CASE WHEN file_kind = 'turn' THEN r.count ELSE r.probability END) IS NOT NULL
