WITH t AS (SELECT corridor_id, unnest(edge_relations) AS r FROM count_intervals WHERE file_kind = 'ratio'),
p AS (SELECT corridor_id,
             CASE WHEN r.via IS NULL THEN [r.from_edge, r.to_edge] ELSE [r.from_edge, r.via, r.to_edge] END AS path,
             sum(CAST(r.probability AS DOUBLE)) / 1.0 AS v
      FROM t WHERE r.probability IS NOT NULL GROUP BY ALL)
SELECT corridor_id, path[1] AS from_edge, count(*) AS n_siblings, sum(v) AS sibling_sum,
       sum(v) > 1 + 1e-9 AS over_one
FROM p GROUP BY ALL
