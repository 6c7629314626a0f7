{usable_landings}
, c AS (
    SELECT ts - (((ts % 3600) + 3600) % 3600) AS period_start, square_id,
           count(*) AS landings, count(DISTINCT bee_id) AS bees
    FROM usable GROUP BY 1, 2
), r AS (
    SELECT *, row_number() OVER (PARTITION BY period_start ORDER BY landings DESC, bees DESC, square_id) AS rank
    FROM c
)
SELECT period_start, rank, square_id, landings, bees FROM r WHERE rank <= 3
