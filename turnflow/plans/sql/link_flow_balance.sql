WITH good AS (
  SELECT s.corridor_id, s.code, t.entrance_direction, t.exit_direction, t.vehicle_count AS v,
         CAST(floor(epoch_us(t.data_update_time) / 900000000) AS BIGINT) * 900 AS bin_sec
  FROM turn_counts t JOIN sites s ON s.id = t.intersection_id
  WHERE t.entrance_direction IN ('N', 'E', 'S', 'W') AND t.exit_direction IN ('N', 'E', 'S', 'W') AND t.vehicle_count >= 0),
paths AS (SELECT DISTINCT corridor_id, list_filter(string_split(edges, ' '), lambda x: x <> '') AS e FROM route_candidates WHERE edges IS NOT NULL),
ends AS (SELECT corridor_id, code, side, code || '-' || d || '-' || side AS edge
         FROM sites, unnest(['N', 'E', 'S', 'W']) AS a(d), unnest(['in', 'out']) AS b(side)),
passed AS (SELECT p.corridor_id, p.e, p.i, ends.code, ends.side, ends.edge
           FROM (SELECT corridor_id, e, unnest(range(1, len(e) + 1)) AS i FROM paths) p
           JOIN ends ON ends.corridor_id = p.corridor_id AND ends.edge = p.e[p.i]),
links AS (
  SELECT DISTINCT a.corridor_id, a.edge AS from_edge, b.edge AS to_edge
  FROM passed a JOIN passed b ON a.corridor_id = b.corridor_id AND a.e = b.e AND a.i < b.i
  WHERE a.side = 'out' AND b.side = 'in' AND a.code <> b.code
    AND NOT EXISTS (SELECT 1 FROM passed c WHERE c.corridor_id = a.corridor_id AND c.e = a.e AND c.i > a.i AND c.i < b.i)),
outs AS (SELECT corridor_id, code || '-' || exit_direction || '-out' AS from_edge, bin_sec, sum(v) AS departed FROM good GROUP BY ALL),
ins AS (SELECT corridor_id, code || '-' || entrance_direction || '-in' AS to_edge, bin_sec, sum(v) AS arrived FROM good GROUP BY ALL),
days AS (
  SELECT corridor_id, from_edge, to_edge, CAST(timezone('America/Chicago', to_timestamp(bin_sec)) AS DATE) AS local_date, count(*) AS bins,
         CAST(sum(departed) AS BIGINT) AS departed, CAST(sum(arrived) AS BIGINT) AS arrived
  FROM links JOIN outs USING (corridor_id, from_edge) JOIN ins USING (corridor_id, to_edge, bin_sec) GROUP BY ALL)
SELECT *, CASE WHEN departed + arrived = 0 THEN 0.0 ELSE (departed - arrived) / CAST(greatest(departed, arrived) AS DOUBLE) END AS imbalance
FROM days
