{usable_landings}
, c AS (SELECT window_start, square_id, count(*) AS landings FROM usable GROUP BY window_start, square_id)
, spine AS (SELECT DISTINCT window_start, s AS square_id FROM c, range(0, 100) q(s))
SELECT spine.window_start, spine.window_start + 3 AS window_end, spine.square_id,
       coalesce(c.landings, 0) AS landings
FROM spine LEFT JOIN c USING (window_start, square_id)
