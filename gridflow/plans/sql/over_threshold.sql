{usable_landings}
SELECT bee_id, count(DISTINCT square_id) AS square_count FROM usable GROUP BY bee_id
HAVING count(DISTINCT square_id) > 2
