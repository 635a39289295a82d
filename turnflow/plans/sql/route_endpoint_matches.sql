WITH cand AS (
  SELECT corridor_id, list_filter(string_split(edges, ' '), lambda x: x <> '') AS e, route_file, line_no, route_id,
         CASE WHEN probability IS NULL THEN 1.0 WHEN probability <= 0 THEN 0.0 ELSE probability END AS w
  FROM route_candidates WHERE edges IS NOT NULL),
merged AS (
  SELECT corridor_id, e AS edges, sum(w) AS weight, count(*) AS occurrences,
         arg_max(route_id, (route_file, line_no)) FILTER (WHERE route_id IS NOT NULL) AS route_id
  FROM cand WHERE len(e) > 0 GROUP BY corridor_id, e),
routes AS (
  SELECT corridor_id, CAST(row_number() OVER (PARTITION BY corridor_id ORDER BY edges) - 1 AS INTEGER) AS route_idx,
         route_id, edges, weight, occurrences, CAST(len(edges) AS INTEGER) AS n_edges
  FROM merged),
iv AS (SELECT *, CASE WHEN begin LIKE '%:%' THEN CAST(split_part(begin, ':', 1) AS DOUBLE) * 3600 + CAST(split_part(begin, ':', 2) AS DOUBLE) * 60 + CAST(split_part(begin, ':', 3) AS DOUBLE) ELSE CAST(begin AS DOUBLE) END AS b, CASE WHEN "end" LIKE '%:%' THEN CAST(split_part("end", ':', 1) AS DOUBLE) * 3600 + CAST(split_part("end", ':', 2) AS DOUBLE) * 60 + CAST(split_part("end", ':', 3) AS DOUBLE) ELSE CAST("end" AS DOUBLE) END AS e FROM count_intervals),
t_ AS (SELECT corridor_id, file_kind, b, e, unnest(edge_relations) AS r FROM iv WHERE file_kind IN ('turn', 'ratio')),
ed_ AS (SELECT corridor_id, b, e, unnest(edges) AS x FROM iv WHERE file_kind = 'edgedata'),
odz_ AS (SELECT corridor_id, b, e, unnest(taz_relations) AS z FROM iv WHERE file_kind = 'od'),
ode_ AS (SELECT corridor_id, b, e, unnest(edge_relations) AS r FROM iv WHERE file_kind = 'od'),
obs_all AS (
  SELECT corridor_id, CASE WHEN file_kind = 'turn' THEN 'turn' ELSE 'ratio' END AS kind, b, e,
         CASE WHEN r.via IS NULL THEN [r.from_edge, r.to_edge] ELSE [r.from_edge, r.via, r.to_edge] END AS path,
         CAST(CASE WHEN file_kind = 'turn' THEN r.count ELSE r.probability END AS DOUBLE) AS v FROM t_
  UNION ALL SELECT corridor_id, 'edge', b, e, [x.edge_id], CAST(x.entered AS DOUBLE) FROM ed_
  UNION ALL SELECT corridor_id, 'depart', b, e, [x.edge_id], CAST(x.departed AS DOUBLE) FROM ed_
  UNION ALL SELECT corridor_id, 'arrival', b, e, [x.edge_id], CAST(x.arrived AS DOUBLE) FROM ed_
  UNION ALL SELECT corridor_id, 'zone_od', b, e, [z.from_zone, z.to_zone], CAST(z.count AS DOUBLE) FROM odz_
  UNION ALL SELECT corridor_id, 'od', b, e, [r.from_edge, r.to_edge], CAST(r.count AS DOUBLE) FROM ode_),
obs AS (SELECT * FROM obs_all WHERE v IS NOT NULL),
locs AS (SELECT DISTINCT corridor_id, kind, path FROM obs),
ematch AS (
  SELECT l.corridor_id, l.kind, l.path, r.route_idx FROM locs l JOIN routes r ON r.corridor_id = l.corridor_id
  WHERE (l.kind = 'depart' AND r.edges[1] = l.path[1])
     OR (l.kind = 'arrival' AND r.edges[-1] = l.path[1])
     OR (l.kind = 'od' AND r.edges[1] = l.path[1] AND r.edges[-1] = l.path[2]))
SELECT * FROM ematch
