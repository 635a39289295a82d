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
  FROM merged)
SELECT corridor_id, route_idx, route_id, edges, weight, occurrences, n_edges FROM routes
