SELECT s.code, CAST(t.data_update_time AT TIME ZONE 'UTC' AS DATE) AS count_date,
       CAST(sum(coalesce(t.vehicle_count, 0)) AS BIGINT) AS vehicle_count, count(*) AS readings,
       max(t.received_at) AS last_received
FROM turn_counts t JOIN sites s ON s.id = t.intersection_id
GROUP BY ALL
