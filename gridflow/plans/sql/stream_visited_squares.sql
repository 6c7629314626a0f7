{usable_landings}
SELECT bee_id, list_sort(list(DISTINCT square_id)) AS squares, count(DISTINCT square_id) AS square_count
FROM usable GROUP BY bee_id
