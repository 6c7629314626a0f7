{accepted_lines}
, archive AS (SELECT DISTINCT seq, bee_id, ts, x, y FROM landings)
, sent AS (
    SELECT bee_id, ts, x, y, min(record_id) AS record_id FROM accepted GROUP BY bee_id, ts, x, y
)
SELECT 'archive' AS source, seq AS source_id, bee_id, ts, x, y FROM archive
UNION ALL
SELECT 'feed', record_id, bee_id, ts, CAST(x AS DOUBLE), CAST(y AS DOUBLE) FROM sent s
WHERE NOT EXISTS (SELECT 1 FROM archive a WHERE a.bee_id = s.bee_id AND a.ts = s.ts AND floor(a.x) = s.x AND floor(a.y) = s.y)
