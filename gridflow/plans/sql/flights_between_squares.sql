{usable_landings}
, steps AS (
    SELECT bee_id, lag(square_id) OVER (PARTITION BY bee_id ORDER BY ts, seq) AS from_square_id,
           square_id AS to_square_id
    FROM usable
)
SELECT from_square_id, to_square_id, count(*) AS flights, count(DISTINCT bee_id) AS bees
FROM steps WHERE from_square_id IS NOT NULL
GROUP BY from_square_id, to_square_id
