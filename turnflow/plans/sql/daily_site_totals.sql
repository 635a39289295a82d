SELECT s.name, CAST(t.data_update_time AT TIME ZONE 'UTC' AS DATE) AS count_date,
       CAST(sum(coalesce(t.vehicle_count, 0)) AS BIGINT) AS vehicle_count
FROM turn_counts t JOIN sites s ON t.intersection_id = s.id
WHERE CAST(t.data_update_time AT TIME ZONE 'UTC' AS DATE) BETWEEN DATE '2022-01-01' AND DATE '2025-12-31'
GROUP BY ALL
