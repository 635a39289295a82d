WITH i AS (
  SELECT corridor_id, file_name,
         CASE WHEN begin LIKE '%:%' THEN CAST(split_part(begin, ':', 1) AS DOUBLE) * 3600 + CAST(split_part(begin, ':', 2) AS DOUBLE) * 60 + CAST(split_part(begin, ':', 3) AS DOUBLE) ELSE CAST(begin AS DOUBLE) END AS b,
         CASE WHEN "end" LIKE '%:%' THEN CAST(split_part("end", ':', 1) AS DOUBLE) * 3600 + CAST(split_part("end", ':', 2) AS DOUBLE) * 60 + CAST(split_part("end", ':', 3) AS DOUBLE) ELSE CAST("end" AS DOUBLE) END AS e,
         unnest(edges) AS x
  FROM count_intervals WHERE file_kind = 'edgedata'),
m AS (
  SELECT corridor_id, file_name, 'edge' AS kind, b, e, [x.edge_id] AS path, x.entered AS v FROM i
  UNION ALL SELECT corridor_id, file_name, 'depart', b, e, [x.edge_id], x.departed FROM i
  UNION ALL SELECT corridor_id, file_name, 'arrival', b, e, [x.edge_id], x.arrived FROM i)
SELECT corridor_id, file_name, kind, b AS "begin", e AS "end", path, CAST(v AS DOUBLE) AS value
FROM m WHERE v IS NOT NULL
