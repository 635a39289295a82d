WITH sw AS (
  SELECT schedule_id, period, start_prog, s.time AS t, s."to" AS prog, i
  FROM (SELECT *, unnest(switches) AS s, unnest(range(1, len(switches) + 1)) AS i FROM signal_schedules)),
o AS (SELECT *, row_number() OVER (PARTITION BY schedule_id ORDER BY t, i) AS k FROM sw),
r AS (
  SELECT schedule_id, 0 AS from_second, min(t) AS to_second, any_value(start_prog) AS program FROM o GROUP BY schedule_id
  UNION ALL
  SELECT a.schedule_id, a.t, coalesce(b.t, a.period), a.prog
  FROM o a LEFT JOIN o b ON b.schedule_id = a.schedule_id AND b.k = a.k + 1
  UNION ALL
  SELECT schedule_id, 0, period, start_prog FROM signal_schedules WHERE len(switches) = 0)
SELECT r.schedule_id, b.junction_id, CAST(from_second AS BIGINT) AS from_second, CAST(to_second AS BIGINT) AS to_second, program
FROM r LEFT JOIN schedule_bindings b ON b.schedule_id = r.schedule_id
WHERE to_second > from_second
