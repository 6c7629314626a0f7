-- Usable archive landings, copies (equal seq) taken once; shared prefix of the archive queries.
WITH usable AS (
    SELECT DISTINCT seq, bee_id, ts,
           CAST(floor(x) AS INTEGER) AS square_x,
           CAST(floor(y) AS INTEGER) AS square_y,
           CAST(floor(x) AS INTEGER) + 10 * CAST(floor(y) AS INTEGER) AS square_id,
           ts - (((ts % 3) + 3) % 3) AS window_start
    FROM landings
    WHERE bee_id IS NOT NULL AND ts IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL
      AND x >= 0 AND x < 10 AND y >= 0 AND y < 10
)
