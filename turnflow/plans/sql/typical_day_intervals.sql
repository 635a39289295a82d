WITH r AS (
  SELECT s.corridor_id, CAST(timezone('America/Chicago', t.data_update_time) AS DATE) AS local_date,
         s.code, t.entrance_direction, t.exit_direction,
         CAST(floor(epoch_us(t.data_update_time) / 900000000) AS BIGINT) * 900 AS bin_sec, t.vehicle_count
  FROM turn_counts t JOIN sites s ON t.intersection_id = s.id
  WHERE t.entrance_direction IS NOT NULL AND t.exit_direction IS NOT NULL),
o AS (SELECT corridor_id, local_date, code, entrance_direction, exit_direction, bin_sec,
             CAST(sum(coalesce(vehicle_count, 0)) AS BIGINT) AS vc
      FROM r GROUP BY ALL),
w AS (SELECT o.*, l.day_type, timezone('America/Chicago', to_timestamp(bin_sec)) AS wall
      FROM o JOIN day_labels l ON l.label_date = o.local_date),
b AS (SELECT *, CAST(extract(hour FROM wall) * 3600 + extract(minute FROM wall) * 60 AS BIGINT) AS "begin" FROM w)
SELECT corridor_id, day_type, code, entrance_direction, exit_direction, "begin", "begin" + 900 AS "end",
       code || '-' || entrance_direction || '-in' AS from_edge, code || '-' || exit_direction || '-out' AS to_edge,
       count(*) AS bins, sum(vc) / count(*) AS mean_count,
       CAST(floor(CAST(sum(vc) AS DOUBLE) / count(*) + 0.5) AS BIGINT) AS vehicle_count
FROM b GROUP BY ALL
