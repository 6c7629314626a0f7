{usable_landings}
, ordered AS (
    SELECT seq, bee_id, window_start, square_id,
           max(window_start) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS open_ws
    FROM usable
)
SELECT window_start, window_start + 3 AS window_end, square_id, count(DISTINCT bee_id) AS bees
FROM ordered WHERE open_ws IS NULL OR open_ws <= window_start
GROUP BY window_start, square_id
