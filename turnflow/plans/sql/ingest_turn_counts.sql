WITH s AS (SELECT id, min(code) AS code FROM sites GROUP BY id)
SELECT t.data_update_time, t.intersection_id, s.code, t.entrance_direction, t.exit_direction, t.vehicle_count,
       t.received_at, CAST(timezone('America/Chicago', t.data_update_time) AS DATE) AS local_date
FROM turn_counts t JOIN s ON s.id = t.intersection_id
WHERE t.entrance_direction IN ('N', 'E', 'S', 'W') AND t.exit_direction IN ('N', 'E', 'S', 'W')
  AND t.vehicle_count IS NOT NULL AND t.vehicle_count >= 0
