{accepted_lines}
, ordered AS (
    SELECT window_start, square_id,
           max(window_start) OVER (ORDER BY record_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS open_ws
    FROM accepted
)
SELECT window_start, square_id, count(*) AS late_landings FROM ordered
WHERE open_ws > window_start GROUP BY window_start, square_id
