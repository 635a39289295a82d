WITH d AS (
  SELECT corridor_id,
         CASE WHEN depart LIKE '%:%' THEN CAST(split_part(depart, ':', 1) AS DOUBLE) * 3600 + CAST(split_part(depart, ':', 2) AS DOUBLE) * 60 + CAST(split_part(depart, ':', 3) AS DOUBLE) ELSE CAST(depart AS DOUBLE) END AS s
  FROM departures WHERE element = 'vehicle'),
c AS (SELECT corridor_id, CASE WHEN s >= 0 AND s < 86400 THEN CAST(floor(s / 900) AS BIGINT)
                               WHEN s = 86400 THEN 95 END AS cell FROM d),
x AS (SELECT corridor_id, count(*) FILTER (WHERE cell IS NULL) AS excluded FROM c GROUP BY ALL),
g AS (SELECT corridor_id, excluded, unnest(range(0, 96)) AS cell FROM x),
n AS (SELECT corridor_id, cell, count(*) AS k FROM c WHERE cell IS NOT NULL GROUP BY ALL)
SELECT g.corridor_id, CAST(g.cell * 900 AS DOUBLE) AS "begin", CAST((g.cell + 1) * 900 AS DOUBLE) AS "end",
       coalesce(n.k, 0) AS departures, g.excluded
FROM g LEFT JOIN n USING (corridor_id, cell)
