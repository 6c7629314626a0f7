{accepted_lines}
, visits AS (
    SELECT bee_id, ts - (((ts % 86400) + 86400) % 86400) AS day_start, square_id FROM accepted
    UNION
    SELECT bee_id, ts - (((ts % 86400) + 86400) % 86400), CAST(floor(x) AS INTEGER) + 10 * CAST(floor(y) AS INTEGER)
    FROM landings
    WHERE bee_id IS NOT NULL AND ts IS NOT NULL AND x >= 0 AND x < 10 AND y >= 0 AND y < 10
), firsts AS (
    SELECT *, day_start = min(day_start) OVER (PARTITION BY bee_id, square_id) AS is_new FROM visits
), days AS (
    SELECT bee_id, day_start, list_sort(list(square_id)) AS squares, count(*) FILTER (is_new) AS new_squares
    FROM firsts GROUP BY bee_id, day_start
)
SELECT *, sum(new_squares) OVER (PARTITION BY bee_id ORDER BY day_start) AS squares_to_date FROM days
