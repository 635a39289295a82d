WITH good AS (
  SELECT s.corridor_id, s.code, t.entrance_direction, t.exit_direction, t.vehicle_count AS v,
         CAST(floor(epoch_us(t.data_update_time) / 900000000) AS BIGINT) * 900 AS bin_sec
  FROM turn_counts t JOIN sites s ON s.id = t.intersection_id
  WHERE t.entrance_direction IN ('N', 'E', 'S', 'W') AND t.exit_direction IN ('N', 'E', 'S', 'W') AND t.vehicle_count >= 0),
bins AS (SELECT code, bin_sec, CAST(timezone('America/Chicago', to_timestamp(bin_sec)) AS DATE) AS local_date, CAST(sum(v) AS BIGINT) AS v FROM good GROUP BY ALL),
hours AS (
  SELECT a.code, a.local_date, a.bin_sec, sum(b.v) AS volume, max(b.v) AS fullest
  FROM bins a JOIN bins b ON b.code = a.code AND b.local_date = a.local_date AND b.bin_sec BETWEEN a.bin_sec AND a.bin_sec + 2700
  GROUP BY ALL HAVING count(*) = 4),
best AS (SELECT * FROM hours QUALIFY row_number() OVER (PARTITION BY code, local_date ORDER BY volume DESC, bin_sec) = 1)
SELECT code, local_date, to_timestamp(best.bin_sec) AS peak_start, CAST(volume AS BIGINT) AS peak_volume,
       CASE WHEN volume > 0 THEN volume / (4.0 * fullest) END AS peak_factor,
       (SELECT CAST(sum(v) AS BIGINT) FROM bins WHERE bins.code = best.code AND bins.local_date = best.local_date) AS day_volume
FROM best
