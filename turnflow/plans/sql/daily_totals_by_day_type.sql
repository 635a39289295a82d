WITH d AS (
  SELECT s.code, CAST(timezone('America/Chicago', t.data_update_time) AS DATE) AS local_date,
         CAST(sum(coalesce(t.vehicle_count, 0)) AS BIGINT) AS daily
  FROM turn_counts t JOIN sites s ON t.intersection_id = s.id GROUP BY ALL)
SELECT d.code, l.day_type, count(*) AS days, avg(d.daily) AS mean_daily, max(d.daily) AS max_daily
FROM d JOIN day_labels l ON l.label_date = d.local_date
GROUP BY ALL
