{accepted_lines}
, ordered AS (
    SELECT bee_id, window_start, square_id,
           max(window_start) OVER (ORDER BY record_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS open_ws
    FROM accepted
), counted AS (SELECT bee_id, window_start, square_id FROM ordered WHERE open_ws IS NULL OR open_ws <= window_start)
, c AS (SELECT window_start, square_id, count(DISTINCT bee_id) AS n FROM counted GROUP BY window_start, square_id)
, spine AS (
    SELECT w AS window_start, s AS square_id
    FROM (SELECT min(window_start) lo, max(window_start) hi FROM counted) b,
         range(b.lo, b.hi + 1, 3) r(w), range(0, 100) q(s)
)
SELECT spine.window_start, CAST(spine.square_id AS VARCHAR) AS record_key,
       CAST(coalesce(c.n, 0) AS VARCHAR) AS record_value
FROM spine LEFT JOIN c USING (window_start, square_id)
