WITH iv AS (SELECT *, CASE WHEN begin LIKE '%:%' THEN CAST(split_part(begin, ':', 1) AS DOUBLE) * 3600 + CAST(split_part(begin, ':', 2) AS DOUBLE) * 60 + CAST(split_part(begin, ':', 3) AS DOUBLE) ELSE CAST(begin AS DOUBLE) END AS b, CASE WHEN "end" LIKE '%:%' THEN CAST(split_part("end", ':', 1) AS DOUBLE) * 3600 + CAST(split_part("end", ':', 2) AS DOUBLE) * 60 + CAST(split_part("end", ':', 3) AS DOUBLE) ELSE CAST("end" AS DOUBLE) END AS e FROM count_intervals),
s AS (SELECT corridor_id, min(b) AS gb, max(e) AS ge, min(e - b) AS step FROM iv GROUP BY corridor_id),
cells AS (SELECT corridor_id, gb + k * step AS cb, gb + (k + 1) * step AS ce
          FROM (SELECT *, unnest(range(0, CAST(ceil((ge - gb) / step) AS BIGINT))) AS k FROM s)),
t AS (SELECT corridor_id, file_kind, b, e, unnest(edge_relations) AS r FROM iv WHERE file_kind IN ('turn', 'ratio')),
ed AS (SELECT corridor_id, b, e, unnest(edges) AS x FROM iv WHERE file_kind = 'edgedata'),
od AS (SELECT corridor_id, b, e, unnest(taz_relations) AS z FROM iv WHERE file_kind = 'od'),
oe AS (SELECT corridor_id, b, e, unnest(edge_relations) AS r FROM iv WHERE file_kind = 'od'),
obs AS (
  SELECT corridor_id, CASE WHEN file_kind = 'turn' THEN 'turn' ELSE 'ratio' END AS kind, b, e,
         CASE WHEN r.via IS NULL THEN [r.from_edge, r.to_edge] ELSE [r.from_edge, r.via, r.to_edge] END AS path,
         CAST(CASE WHEN file_kind = 'turn' THEN r.count ELSE r.probability END AS DOUBLE) AS v FROM t
  UNION ALL SELECT corridor_id, 'edge', b, e, [x.edge_id], CAST(x.entered AS DOUBLE) FROM ed
  UNION ALL SELECT corridor_id, 'depart', b, e, [x.edge_id], CAST(x.departed AS DOUBLE) FROM ed
  UNION ALL SELECT corridor_id, 'arrival', b, e, [x.edge_id], CAST(x.arrived AS DOUBLE) FROM ed
  UNION ALL SELECT corridor_id, 'zone_od', b, e, [z.from_zone, z.to_zone], CAST(z.count AS DOUBLE) FROM od
  UNION ALL SELECT corridor_id, 'od', b, e, [r.from_edge, r.to_edge], CAST(r.count AS DOUBLE) FROM oe),
good AS (SELECT * FROM obs WHERE v IS NOT NULL),
counted AS (
  SELECT c.corridor_id, c.cb, c.ce, g.kind, g.path,
         (least(c.ce, g.e) - greatest(c.cb, g.b)) / (g.e - g.b) AS share, g.v
  FROM good g JOIN cells c ON c.corridor_id = g.corridor_id AND c.cb < g.e AND c.ce > g.b
  WHERE g.kind <> 'ratio' AND g.e > g.b)
SELECT corridor_id, cb AS "begin", ce AS "end", kind, path, sum(floor(v * share)) AS value
FROM counted WHERE share > 0 GROUP BY ALL
UNION ALL
SELECT c.corridor_id, c.cb, c.ce, 'ratio', r.path, r.v
FROM cells c JOIN (SELECT corridor_id, path, sum(v) AS v FROM good WHERE kind = 'ratio' GROUP BY ALL) r
  ON r.corridor_id = c.corridor_id
