{accepted_lines}
, firsts AS (SELECT bee_id, square_id, min(record_id) AS first_id FROM accepted GROUP BY bee_id, square_id)
, ranked AS (SELECT bee_id, first_id, row_number() OVER (PARTITION BY bee_id ORDER BY first_id) AS rn FROM firsts)
SELECT bee_id AS record_key, from_hex('0000000000000003') AS record_value, first_id AS detected_record_id
FROM ranked WHERE rn = 3
