WITH iv AS (SELECT corridor_id, CASE WHEN begin LIKE '%:%' THEN CAST(split_part(begin, ':', 1) AS DOUBLE) * 3600 + CAST(split_part(begin, ':', 2) AS DOUBLE) * 60 + CAST(split_part(begin, ':', 3) AS DOUBLE) ELSE CAST(begin AS DOUBLE) END AS b, CASE WHEN "end" LIKE '%:%' THEN CAST(split_part("end", ':', 1) AS DOUBLE) * 3600 + CAST(split_part("end", ':', 2) AS DOUBLE) * 60 + CAST(split_part("end", ':', 3) AS DOUBLE) ELSE CAST("end" AS DOUBLE) END AS e FROM count_intervals),
s AS (SELECT corridor_id, min(b) AS gb, max(e) AS ge, min(e - b) AS step FROM iv GROUP BY corridor_id)
SELECT corridor_id, gb + k * step AS "begin", gb + (k + 1) * step AS "end"
FROM (SELECT *, unnest(range(0, CAST(ceil((ge - gb) / step) AS BIGINT))) AS k FROM s)
