{accepted_lines}
, visits AS (
    SELECT bee_id, square_id, min(record_id) AS first_id, arg_min(ts, record_id) AS ts
    FROM accepted GROUP BY bee_id, square_id
), detections AS (
    SELECT ts FROM visits
    QUALIFY row_number() OVER (PARTITION BY bee_id ORDER BY first_id) = 3
)
SELECT ts - ((ts % 3600 + 3600) % 3600) AS hour_start, count(*) AS new_travellers
FROM detections GROUP BY hour_start
