WITH iv AS (
  SELECT *, CASE WHEN begin LIKE '%:%' THEN CAST(split_part(begin, ':', 1) AS DOUBLE) * 3600 + CAST(split_part(begin, ':', 2) AS DOUBLE) * 60 + CAST(split_part(begin, ':', 3) AS DOUBLE) ELSE CAST(begin AS DOUBLE) END AS b, CASE WHEN "end" LIKE '%:%' THEN CAST(split_part("end", ':', 1) AS DOUBLE) * 3600 + CAST(split_part("end", ':', 2) AS DOUBLE) * 60 + CAST(split_part("end", ':', 3) AS DOUBLE) ELSE CAST("end" AS DOUBLE) END AS e FROM count_intervals WHERE corridor_id = 'hub' AND file_kind = 'turn'),
m AS (SELECT b AS "begin", r.from_edge, r.to_edge, CAST(sum(CAST(r.count AS DOUBLE)) AS BIGINT) AS measured
      FROM (SELECT b, unnest(edge_relations) AS r FROM iv WHERE e - b = 900) WHERE r.count IS NOT NULL GROUP BY ALL),
rc AS (SELECT route_id, arg_max(edges, (route_file, line_no)) AS edges FROM route_candidates
       WHERE corridor_id = 'hub' AND route_id IS NOT NULL GROUP BY ALL),
dep AS (SELECT d.trip_id, CASE WHEN d.depart LIKE '%:%' THEN CAST(split_part(d.depart, ':', 1) AS DOUBLE) * 3600 + CAST(split_part(d.depart, ':', 2) AS DOUBLE) * 60 + CAST(split_part(d.depart, ':', 3) AS DOUBLE) ELSE CAST(d.depart AS DOUBLE) END AS s,
               list_filter(string_split(coalesce(d.edges, rc.edges), ' '), lambda x: x <> '') AS e
        FROM departures d LEFT JOIN rc ON rc.route_id = d.route_id
        WHERE d.corridor_id = 'hub' AND d.element = 'vehicle'),
a AS (SELECT m."begin", m.from_edge, m.to_edge, count(dep.trip_id) AS assigned
      FROM m LEFT JOIN dep ON m."begin" <= dep.s AND dep.s < m."begin" + 900
           AND list_position(dep.e, m.from_edge) > 0
           AND list_position(dep.e[list_position(dep.e, m.from_edge):list_position(dep.e, m.from_edge) + 1], m.to_edge) > 0
      GROUP BY ALL),
x AS (SELECT m.*, a.assigned, m.measured - a.assigned AS deficit, 4.0 * m.measured AS mh, 4.0 * a.assigned AS ah
      FROM m JOIN a USING ("begin", from_edge, to_edge))
SELECT "begin", from_edge, to_edge, measured, assigned, deficit,
       CASE WHEN mh + ah = 0 THEN 0.0 ELSE sqrt(2 * (mh - ah) * (mh - ah) / (mh + ah)) END AS geh,
       (CASE WHEN mh + ah = 0 THEN 0.0 ELSE sqrt(2 * (mh - ah) * (mh - ah) / (mh + ah)) END) < 5 AS geh_ok
FROM x
