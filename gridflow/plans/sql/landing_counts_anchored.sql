{usable_landings}
, o AS (SELECT arg_min(ts, seq) AS origin FROM usable)
, w AS (SELECT ts - (((ts - o.origin) % 3 + 3) % 3) AS window_start, square_id FROM usable, o)
SELECT window_start, window_start + 3 AS window_end, square_id, count(*) AS landings
FROM w GROUP BY window_start, square_id
