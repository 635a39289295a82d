SELECT s.corridor_id, CAST(timezone('America/Chicago', t.data_update_time) AS DATE) AS local_date,
       count(DISTINCT s.code) AS sites_reporting,
       count(DISTINCT (s.code, t.entrance_direction, t.exit_direction)) AS movements,
       count(DISTINCT (s.code, t.entrance_direction, t.exit_direction,
                       floor(epoch_us(t.data_update_time) / 900000000))) AS observed_bins,
       count(*) AS readings, CAST(sum(coalesce(t.vehicle_count, 0)) AS BIGINT) AS vehicles
FROM turn_counts t JOIN sites s ON t.intersection_id = s.id
WHERE t.entrance_direction IS NOT NULL AND t.exit_direction IS NOT NULL
GROUP BY ALL
