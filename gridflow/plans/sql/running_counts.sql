{usable_landings}
, per_second AS (
    SELECT window_start, square_id, ts AS as_of, count(*) AS n FROM usable GROUP BY 1, 2, 3
)
SELECT window_start, square_id, as_of,
       sum(n) OVER (PARTITION BY window_start, square_id ORDER BY as_of) AS landings_so_far
FROM per_second
