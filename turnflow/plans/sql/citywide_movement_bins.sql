SELECT intersection_id, entrance_direction, exit_direction,
       to_timestamp(CAST(floor(epoch_us(data_update_time) / 900000000) AS BIGINT) * 900) AS bin_start,
       CAST(sum(coalesce(vehicle_count, 0)) AS BIGINT) AS vehicle_count,
       count(*) AS readings
FROM turn_counts
WHERE intersection_id IS NOT NULL AND entrance_direction IS NOT NULL AND exit_direction IS NOT NULL
GROUP BY ALL
