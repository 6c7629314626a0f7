WITH raw AS (
    SELECT record_id, record_key, record_value,
           CASE WHEN octet_length(record_value) = 8
                THEN CAST(CAST(('0x' || hex(record_value)) AS UBIGINT) AS HUGEINT) END AS u
    FROM traveller_records
)
SELECT record_id, record_key AS bee_id,
       CAST(CASE WHEN u >= 9223372036854775808 THEN u - 18446744073709551616 ELSE u END AS BIGINT) AS square_count,
       coalesce(length(record_key) > 0, false) AND u IS NOT NULL AS saveable
FROM raw
