{usable_landings}
, o AS (SELECT arg_min(ts, seq) AS origin FROM usable)
, w AS (SELECT seq, square_id, ts - (((ts - o.origin) % 3 + 3) % 3) AS aw FROM usable, o)
, ordered AS (
    SELECT aw, square_id,
           max(aw) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS open_ws
    FROM w
)
SELECT aw AS window_start, aw + 3 AS window_end, square_id, count(*) AS landings
FROM ordered WHERE open_ws IS NULL OR open_ws <= aw
GROUP BY aw, square_id
