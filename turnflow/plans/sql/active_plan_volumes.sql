WITH b AS (
  SELECT s.code, sc.schedule_id, sc.start_prog, sc.switches,
         CAST(floor(epoch_us(t.data_update_time) / 900000000) AS BIGINT) * 900 AS bin_sec,
         CAST(sum(coalesce(t.vehicle_count, 0)) AS BIGINT) AS vehicle_count
  FROM turn_counts t JOIN sites s ON t.intersection_id = s.id
  JOIN schedule_bindings sb ON sb.junction_id = s.code JOIN signal_schedules sc ON sc.schedule_id = sb.schedule_id
  GROUP BY ALL),
l AS (SELECT *, CAST((epoch_us(timezone('America/Chicago', to_timestamp(bin_sec))) % 86400000000) / 1000000 AS BIGINT) AS local_second FROM b),
p AS (
  SELECT l.code, l.bin_sec,
         (SELECT x.s."to" FROM (SELECT unnest(l.switches) AS s, unnest(range(1, len(l.switches) + 1)) AS i) x
          WHERE x.s.time <= l.local_second ORDER BY x.s.time DESC, x.i DESC LIMIT 1) AS prog
  FROM l),
q AS (SELECT l.code, coalesce(p.prog, l.start_prog) AS program, l.vehicle_count FROM l JOIN p USING (code, bin_sec))
SELECT code, program, count(*) AS bins, CAST(sum(vehicle_count) AS BIGINT) AS vehicles,
       sum(vehicle_count) / count(*) AS mean_per_bin
FROM q GROUP BY ALL
