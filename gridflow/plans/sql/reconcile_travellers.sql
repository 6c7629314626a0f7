{accepted_lines}
, sq AS (SELECT bee_id, count(DISTINCT square_id) AS squares FROM accepted GROUP BY bee_id)
, st AS (SELECT bee_id, count(*) AS stored_rows FROM saved_travellers GROUP BY bee_id)
, j AS (
    SELECT coalesce(sq.bee_id, st.bee_id) AS bee_id, coalesce(sq.squares, 0) AS squares,
           coalesce(st.stored_rows, 0) AS stored_rows, coalesce(sq.squares, 0) > 2 AS detected,
           st.bee_id IS NOT NULL AS has_rows
    FROM sq FULL OUTER JOIN st ON sq.bee_id = st.bee_id
)
SELECT bee_id,
       CASE WHEN detected AND has_rows THEN 'both' WHEN detected THEN 'not_saved' ELSE 'not_detected' END AS status,
       stored_rows, squares
FROM j WHERE detected OR has_rows
