WITH points AS (
    SELECT DISTINCT seq, bee_id, ts - (((ts % 3600) + 3600) % 3600) AS hour_start,
           CAST(floor(x * 16) + 160 * floor(y * 16) AS INTEGER) AS cell_id
    FROM landings
    WHERE bee_id IS NOT NULL AND ts IS NOT NULL AND x >= 0 AND x < 10 AND y >= 0 AND y < 10
), counted AS (
    SELECT hour_start, cell_id, count(*) AS landings, count(DISTINCT bee_id) AS bees FROM points GROUP BY hour_start, cell_id
)
SELECT h.hour_start, CAST(c.range AS INTEGER) AS cell_id, coalesce(landings, 0) AS landings, coalesce(bees, 0) AS bees
FROM (SELECT DISTINCT hour_start FROM points) h CROSS JOIN range(25600) c
LEFT JOIN counted n ON n.hour_start = h.hour_start AND n.cell_id = c.range
