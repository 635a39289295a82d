WITH iv AS (SELECT *, CASE WHEN begin LIKE '%:%' THEN CAST(split_part(begin, ':', 1) AS DOUBLE) * 3600 + CAST(split_part(begin, ':', 2) AS DOUBLE) * 60 + CAST(split_part(begin, ':', 3) AS DOUBLE) ELSE CAST(begin AS DOUBLE) END AS b, CASE WHEN "end" LIKE '%:%' THEN CAST(split_part("end", ':', 1) AS DOUBLE) * 3600 + CAST(split_part("end", ':', 2) AS DOUBLE) * 60 + CAST(split_part("end", ':', 3) AS DOUBLE) ELSE CAST("end" AS DOUBLE) END AS e FROM count_intervals),
t AS (SELECT corridor_id, file_name, file_kind, b, e, unnest(edge_relations) AS r FROM iv WHERE file_kind IN ('turn', 'ratio')),
ed AS (SELECT corridor_id, file_name, b, e, unnest(edges) AS x FROM iv WHERE file_kind = 'edgedata'),
oz AS (SELECT corridor_id, file_name, b, e, unnest(taz_relations) AS z FROM iv WHERE file_kind = 'od'),
oe AS (SELECT corridor_id, file_name, b, e, unnest(edge_relations) AS r FROM iv WHERE file_kind = 'od')
SELECT corridor_id, file_name, b AS "begin", e AS "end", CASE WHEN file_kind = 'turn' THEN 'turn' ELSE 'ratio' END AS kind,
       CASE WHEN r.via IS NULL THEN [r.from_edge, r.to_edge] ELSE [r.from_edge, r.via, r.to_edge] END AS path,
       'missing measure' AS problem
FROM t WHERE (CASE WHEN file_kind = 'turn' THEN r.count ELSE r.probability END) IS NULL
UNION ALL
SELECT corridor_id, file_name, b, e, CASE WHEN file_kind = 'turn' THEN 'turn' ELSE 'ratio' END, CAST(NULL AS VARCHAR[]),
       'interval without records'
FROM iv WHERE file_kind IN ('turn', 'ratio') AND coalesce(len(edge_relations), -1) <= 0
UNION ALL SELECT corridor_id, file_name, b, e, 'edge', [x.edge_id], 'missing measure' FROM ed WHERE x.entered IS NULL
UNION ALL SELECT corridor_id, file_name, b, e, 'depart', [x.edge_id], 'missing measure' FROM ed WHERE x.departed IS NULL
UNION ALL SELECT corridor_id, file_name, b, e, 'arrival', [x.edge_id], 'missing measure' FROM ed WHERE x.arrived IS NULL
UNION ALL SELECT corridor_id, file_name, b, e, 'zone_od', [z.from_zone, z.to_zone], 'missing measure' FROM oz WHERE z.count IS NULL
UNION ALL SELECT corridor_id, file_name, b, e, 'od', [r.from_edge, r.to_edge], 'missing measure' FROM oe WHERE r.count IS NULL
