WITH points AS (
    SELECT DISTINCT seq, bee_id, ts, x, y FROM landings
    WHERE bee_id IS NOT NULL AND ts IS NOT NULL AND x >= 0 AND x < 10 AND y >= 0 AND y < 10
), steps AS (
    SELECT bee_id, sqrt((x - lag(x) OVER bee) ** 2 + (y - lag(y) OVER bee) ** 2) AS length
    FROM points WINDOW bee AS (PARTITION BY bee_id ORDER BY ts, seq)
)
SELECT bee_id, count(*) - 1 AS flights, coalesce(sum(length), 0) AS distance, coalesce(max(length), 0) AS longest_flight
FROM steps GROUP BY bee_id
