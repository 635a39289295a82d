WITH r AS (
  SELECT s.code, t.entrance_direction, t.exit_direction,
         CAST(floor(epoch_us(t.data_update_time) / 3600000000) AS BIGINT) * 3600 AS h, t.vehicle_count
  FROM turn_counts t JOIN sites s ON t.intersection_id = s.id
  WHERE t.entrance_direction IS NOT NULL AND t.exit_direction IS NOT NULL)
SELECT code, entrance_direction, exit_direction, to_timestamp(h) AS hour_start,
       CAST(timezone('America/Chicago', to_timestamp(h)) AS DATE) AS local_date,
       CAST(hour(timezone('America/Chicago', to_timestamp(h))) AS INTEGER) AS local_hour,
       CAST(sum(coalesce(vehicle_count, 0)) AS BIGINT) AS vehicle_count, count(*) AS readings
FROM r GROUP BY ALL
