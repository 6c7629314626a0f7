{accepted_lines}
, found AS (
    SELECT bee_id, ts, 1 AS live, record_id AS arrival, square_id FROM accepted
    UNION ALL
    SELECT bee_id, ts, 0, seq, CAST(floor(x) AS INTEGER) + 10 * CAST(floor(y) AS INTEGER)
    FROM landings
    WHERE bee_id IS NOT NULL AND ts IS NOT NULL AND x >= 0 AND x < 10 AND y >= 0 AND y < 10
)
SELECT bee_id, ts AS last_ts, square_id AS last_square_id
FROM found
QUALIFY row_number() OVER (PARTITION BY bee_id ORDER BY ts DESC, live DESC, arrival DESC) = 1
