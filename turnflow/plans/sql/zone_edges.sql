WITH m AS (
  SELECT zone_id, corridor_id, 'origin' AS role, unnest(string_split(edges, ' ')) AS edge FROM zones
  UNION ALL SELECT zone_id, corridor_id, 'destination', unnest(string_split(edges, ' ')) FROM zones
  UNION ALL SELECT zone_id, corridor_id, 'origin', unnest(sources) FROM zones
  UNION ALL SELECT zone_id, corridor_id, 'destination', unnest(sinks) FROM zones)
SELECT DISTINCT zone_id, corridor_id, role, edge FROM m WHERE edge IS NOT NULL AND edge <> ''
