{accepted_lines}
, spelt AS (
    SELECT lower(bee_id) AS bee, bee_id, square_id FROM accepted
    WHERE regexp_full_match(bee_id, '[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}')
), each_spelling AS (
    SELECT bee, bee_id, count(DISTINCT square_id) AS squares FROM spelt GROUP BY bee, bee_id
), per_bee AS (
    SELECT bee, count(*) AS spellings, count(*) FILTER (squares > 2) AS traveller_spellings
    FROM each_spelling GROUP BY bee HAVING count(*) > 1
)
SELECT p.bee AS bee_id, p.spellings, count(DISTINCT s.square_id) AS square_count, p.traveller_spellings
FROM per_bee p JOIN spelt s ON s.bee = p.bee
GROUP BY p.bee, p.spellings, p.traveller_spellings
