{usable_landings}
, ordered AS (
    SELECT seq, bee_id, ts, window_start,
           max(window_start) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS open_window_start
    FROM usable
)
SELECT seq, bee_id, ts, window_start, open_window_start FROM ordered WHERE open_window_start > window_start
