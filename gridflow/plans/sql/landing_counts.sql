{usable_landings}
SELECT window_start, window_start + 3 AS window_end, square_id, count(*) AS landings
FROM usable GROUP BY window_start, square_id
