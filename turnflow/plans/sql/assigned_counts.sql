WITH RECURSIVE cand AS (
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
zm AS (
  SELECT DISTINCT zone_id, role, edge FROM (
    SELECT zone_id, 'origin' AS role, unnest(string_split(edges, ' ')) AS edge FROM zones
    UNION ALL SELECT zone_id, 'destination', unnest(string_split(edges, ' ')) FROM zones
    UNION ALL SELECT zone_id, 'origin', unnest(sources) FROM zones
    UNION ALL SELECT zone_id, 'destination', unnest(sinks) FROM zones) WHERE edge IS NOT NULL AND edge <> ''),
pstart AS (
  SELECT l.corridor_id, l.kind, l.path, r.route_idx, r.edges, list_position(r.edges, l.path[1]) AS i, 2 AS k
  FROM locs l JOIN routes r ON r.corridor_id = l.corridor_id
  WHERE l.kind IN ('turn', 'ratio', 'edge') AND list_position(r.edges, l.path[1]) > 0),
walk AS (
  SELECT * FROM pstart
  UNION ALL
  SELECT corridor_id, kind, path, route_idx, edges,
         i + list_position(edges[i:i + 1], path[k]) - 1, k + 1
  FROM walk WHERE k <= len(path) AND list_position(edges[i:i + 1], path[k]) > 0),
pmatch AS (SELECT corridor_id, kind, path, route_idx FROM walk WHERE k = len(path) + 1),
ematch AS (
  SELECT l.corridor_id, l.kind, l.path, r.route_idx FROM locs l JOIN routes r ON r.corridor_id = l.corridor_id
  WHERE (l.kind = 'depart' AND r.edges[1] = l.path[1])
     OR (l.kind = 'arrival' AND r.edges[-1] = l.path[1])
     OR (l.kind = 'od' AND r.edges[1] = l.path[1] AND r.edges[-1] = l.path[2])),
zmatch AS (
  SELECT l.corridor_id, l.kind, l.path, r.route_idx FROM locs l JOIN routes r ON r.corridor_id = l.corridor_id
  WHERE l.kind = 'zone_od'
    AND EXISTS (SELECT 1 FROM zm WHERE zm.zone_id = l.path[1] AND zm.role = 'origin' AND zm.edge = r.edges[1])
    AND EXISTS (SELECT 1 FROM zm WHERE zm.zone_id = l.path[2] AND zm.role = 'destination' AND zm.edge = r.edges[-1])),
inc AS (SELECT * FROM pmatch UNION ALL SELECT * FROM ematch UNION ALL SELECT * FROM zmatch),
spec AS (SELECT corridor_id, min(b) AS gb, max(e) AS ge, min(e - b) AS step FROM iv GROUP BY corridor_id),
cells AS (SELECT corridor_id, gb + k * step AS cb, gb + (k + 1) * step AS ce
          FROM (SELECT *, unnest(range(0, CAST(ceil((ge - gb) / step) AS BIGINT))) AS k FROM spec)),
targets AS (
  SELECT corridor_id, cb AS "begin", ce AS "end", kind, path, sum(floor(v * share)) AS value FROM (
    SELECT c.corridor_id, c.cb, c.ce, g.kind, g.path, (least(c.ce, g.e) - greatest(c.cb, g.b)) / (g.e - g.b) AS share, g.v
    FROM obs g JOIN cells c ON c.corridor_id = g.corridor_id AND c.cb < g.e AND c.ce > g.b
    WHERE g.kind <> 'ratio' AND g.e > g.b) WHERE share > 0 GROUP BY ALL
  UNION ALL
  SELECT c.corridor_id, c.cb, c.ce, 'ratio', r.path, r.v
  FROM cells c JOIN (SELECT corridor_id, path, sum(v) AS v FROM obs WHERE kind = 'ratio' GROUP BY ALL) r
    ON r.corridor_id = c.corridor_id),
rc AS (SELECT corridor_id, route_id, arg_max(edges, (route_file, line_no)) AS edges
       FROM route_candidates WHERE route_id IS NOT NULL GROUP BY ALL),
dep AS (SELECT d.trip_id, d.corridor_id, CASE WHEN d.depart LIKE '%:%' THEN CAST(split_part(d.depart, ':', 1) AS DOUBLE) * 3600 + CAST(split_part(d.depart, ':', 2) AS DOUBLE) * 60 + CAST(split_part(d.depart, ':', 3) AS DOUBLE) ELSE CAST(d.depart AS DOUBLE) END AS s,
               list_filter(string_split(coalesce(d.edges, rc.edges), ' '), lambda x: x <> '') AS e
        FROM departures d LEFT JOIN rc ON rc.corridor_id = d.corridor_id AND rc.route_id = d.route_id
        WHERE d.element = 'vehicle'),
asg AS (SELECT c.corridor_id, c.cb AS "begin", c.ce AS "end", r.route_idx, count(*) AS n
        FROM dep JOIN cells c ON c.corridor_id = dep.corridor_id AND c.cb <= dep.s AND dep.s < c.ce
        JOIN routes r ON r.corridor_id = dep.corridor_id AND r.edges = dep.e GROUP BY ALL),
ac AS (
  SELECT t.corridor_id, t."begin", t."end", t.kind, t.path, CAST(t.value AS BIGINT) AS measured,
         CAST(coalesce((SELECT sum(a.n) FROM inc i JOIN asg a ON a.corridor_id = i.corridor_id AND a.route_idx = i.route_idx
                        WHERE i.corridor_id = t.corridor_id AND i.kind = t.kind AND i.path = t.path
                          AND a."begin" = t."begin"), 0) AS BIGINT) AS assigned
  FROM targets t WHERE t.kind <> 'ratio')
SELECT *, measured - assigned AS deficit FROM ac
