WITH r AS (
  SELECT s.code, t.entrance_direction, t.exit_direction,
         CAST(floor(epoch_us(t.data_update_time) / 900000000) AS BIGINT) * 900 AS bin_sec,
         t.vehicle_count
  FROM turn_counts t JOIN sites s ON t.intersection_id = s.id
  WHERE s.corridor_id = 'hub'
    AND t.data_update_time >= TIMESTAMPTZ '2024-01-01 00:00:00-06:00'
    AND t.data_update_time <= TIMESTAMPTZ '2024-01-07 23:59:59-06:00'
    AND t.entrance_direction IS NOT NULL AND t.exit_direction IS NOT NULL),
o AS (SELECT code, entrance_direction, exit_direction, bin_sec,
             CAST(sum(coalesce(vehicle_count, 0)) AS BIGINT) AS vc FROM r GROUP BY ALL),
m AS (SELECT code, entrance_direction, exit_direction, min(bin_sec) AS lo, max(bin_sec) AS hi
      FROM o GROUP BY ALL),
g AS (SELECT code, entrance_direction, exit_direction, unnest(range(lo, hi + 900, 900)) AS bin_sec FROM m),
f AS (SELECT g.*, coalesce(o.vc, 0) AS vehicle_count
      FROM g LEFT JOIN o USING (code, entrance_direction, exit_direction, bin_sec)),
z AS (SELECT min(bin_sec) AS origin FROM o)
SELECT code || '-' || entrance_direction || '-in' AS from_edge, bin_sec - origin AS "begin",
       bin_sec - origin + 900 AS "end", CAST(sum(vehicle_count) AS BIGINT) AS entered,
       count(*) AS movements
FROM f, z GROUP BY ALL
