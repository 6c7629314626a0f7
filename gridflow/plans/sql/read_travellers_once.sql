WITH readable AS (
    SELECT record_id, record_key AS bee_id, CAST(CAST(('0x' || hex(record_value)) AS UBIGINT) AS HUGEINT) AS u
    FROM traveller_records WHERE length(record_key) > 0 AND octet_length(record_value) = 8
)
SELECT bee_id, min(record_id) AS record_id,
       CAST(arg_min(CASE WHEN u >= 9223372036854775808 THEN u - 18446744073709551616 ELSE u END, record_id) AS BIGINT) AS square_count
FROM readable GROUP BY bee_id
