WITH r AS (
  SELECT t.data_update_time, CAST(timezone('America/Chicago', t.data_update_time) AS DATE) AS local_date,
         t.vehicle_count
  FROM turn_counts t JOIN sites s ON t.intersection_id = s.id
  WHERE s.code = 'H1'),
g AS (SELECT data_update_time, local_date, sum(coalesce(vehicle_count, 0)) AS total
      FROM r WHERE local_date IN (DATE '2024-06-19', DATE '2024-09-18', DATE '2024-12-25') GROUP BY ALL),
w AS (SELECT *, timezone('America/Chicago', data_update_time) AS wall FROM g)
SELECT local_date, epoch_us(wall) - epoch_us(CAST(CAST(wall AS DATE) AS TIMESTAMP)) AS local_time,
       min(hour(wall) + minute(wall) / 60.0) AS hour_of_day, count(*) AS readings,
       avg(total) AS mean_volume
FROM w GROUP BY local_date, local_time
