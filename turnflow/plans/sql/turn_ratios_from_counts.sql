WITH t AS (
  SELECT s.code, t.entrance_direction, t.exit_direction,
         CAST(sum(coalesce(t.vehicle_count, 0)) AS BIGINT) AS total
  FROM turn_counts t JOIN sites s ON t.intersection_id = s.id
  WHERE s.corridor_id = 'hub'
    AND t.data_update_time >= TIMESTAMPTZ '2024-01-01 00:00:00-06:00'
    AND t.data_update_time <= TIMESTAMPTZ '2024-01-07 23:59:59-06:00'
    AND t.entrance_direction IS NOT NULL AND t.exit_direction IS NOT NULL
  GROUP BY ALL),
e AS (SELECT *, CAST(sum(total) OVER (PARTITION BY code, entrance_direction) AS BIGINT) AS entrance_total FROM t)
SELECT code, entrance_direction, exit_direction,
       code || '-' || entrance_direction || '-in' AS from_edge,
       code || '-' || exit_direction || '-out' AS to_edge, total, entrance_total,
       CASE WHEN entrance_total = 0 THEN NULL ELSE total / entrance_total END AS share
FROM e
