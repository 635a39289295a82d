WITH d AS (
  SELECT data_update_time, intersection_id, entrance_direction, exit_direction, vehicle_count, received_at,
         count(*) AS m
  FROM turn_counts GROUP BY ALL)
SELECT intersection_id, CAST(data_update_time AT TIME ZONE 'UTC' AS DATE) AS count_date,
       CAST(sum(m) AS BIGINT) AS "rows", CAST(sum(m - 1) AS BIGINT) AS exact_repeats,
       CAST(sum(CASE WHEN vehicle_count IS NULL THEN m ELSE 0 END) AS BIGINT) AS null_counts,
       CAST(sum(CASE WHEN coalesce(entrance_direction IN ('N', 'E', 'S', 'W'), false)
                      AND coalesce(exit_direction IN ('N', 'E', 'S', 'W'), false) THEN 0 ELSE m END) AS BIGINT)
         AS bad_directions,
       CAST(sum(CASE WHEN epoch_us(received_at) >
                          (CAST(floor(epoch_us(data_update_time) / 900000000) AS BIGINT) * 900 + 900 + 7200)
                          * 1000000 THEN m ELSE 0 END) AS BIGINT) AS late_rows
FROM d GROUP BY ALL
