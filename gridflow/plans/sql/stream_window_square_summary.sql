{usable_landings}
, ordered AS (
    SELECT bee_id, window_start, square_id,
           max(window_start) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS open_ws
    FROM usable
), counted AS (SELECT bee_id, window_start, square_id FROM ordered WHERE open_ws IS NULL OR open_ws <= window_start)
, c AS (
    SELECT window_start, square_id, count(*) AS landings, count(DISTINCT bee_id) AS bees
    FROM counted GROUP BY window_start, square_id
), spine AS (
    SELECT w AS window_start, s AS square_id
    FROM (SELECT min(window_start) lo, max(window_start) hi FROM counted) b,
         range(b.lo, b.hi + 1, 3) r(w), range(0, 100) q(s)
)
SELECT spine.window_start, spine.window_start + 3 AS window_end, spine.square_id,
       coalesce(c.landings, 0) AS landings, coalesce(c.bees, 0) AS bees
FROM spine LEFT JOIN c USING (window_start, square_id)
