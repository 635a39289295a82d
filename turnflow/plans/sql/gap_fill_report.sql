WITH r AS (
  SELECT s.code, t.entrance_direction, t.exit_direction,
         CAST(floor(epoch_us(t.data_update_time) / 900000000) AS BIGINT) * 900 AS bin_sec
  FROM turn_counts t JOIN sites s ON t.intersection_id = s.id
  WHERE s.corridor_id = 'hub'
    AND t.data_update_time >= TIMESTAMPTZ '2024-01-01 00:00:00-06:00'
    AND t.data_update_time <= TIMESTAMPTZ '2024-01-07 23:59:59-06:00'
    AND t.entrance_direction IS NOT NULL AND t.exit_direction IS NOT NULL),
o AS (SELECT DISTINCT code, entrance_direction, exit_direction, bin_sec FROM r),
n AS (SELECT *, lead(bin_sec) OVER (PARTITION BY code, entrance_direction, exit_direction
                                    ORDER BY bin_sec) AS nxt FROM o)
SELECT code, entrance_direction, exit_direction, to_timestamp(bin_sec + 900) AS gap_start,
       to_timestamp(nxt) AS gap_end, CAST((nxt - bin_sec) / 900 - 1 AS BIGINT) AS gap_bins
FROM n WHERE nxt - bin_sec > 900
