{accepted_lines}
, c AS (SELECT window_start, square_id, count(*) AS n FROM accepted GROUP BY window_start, square_id)
, spine AS (
    SELECT w AS window_start, s AS square_id
    FROM (SELECT min(window_start) lo, max(window_start) hi FROM accepted) b,
         range(b.lo, b.hi + 1, 3) r(w), range(0, 100) q(s)
)
SELECT spine.window_start, CAST(spine.square_id AS VARCHAR) AS record_key,
       CAST(coalesce(c.n, 0) AS VARCHAR) AS record_value
FROM spine LEFT JOIN c USING (window_start, square_id)
