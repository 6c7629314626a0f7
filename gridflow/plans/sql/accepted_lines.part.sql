-- Landing lines split and checked; shared prefix of the raw-line queries.
WITH split AS (
    SELECT record_id, line,
           string_split(regexp_replace(line, ',+$', ''), ',') AS f
    FROM landing_lines
), typed AS (
    SELECT record_id, line, f,
           line IS NOT NULL AND len(f) = 4 AS right_count,
           f[1] AS bee_id,
           trim(f[2], ' ' || chr(9) || chr(13)) AS ts_t,
           trim(f[3], ' ' || chr(9) || chr(13)) AS x_t,
           trim(f[4], ' ' || chr(9) || chr(13)) AS y_t
    FROM split
), checked AS (
    SELECT record_id, bee_id,
           TRY_CAST(ts_t AS BIGINT) AS ts, TRY_CAST(x_t AS BIGINT) AS x, TRY_CAST(y_t AS BIGINT) AS y,
           CASE
             WHEN NOT coalesce(right_count, false) THEN 'field_count'
             WHEN NOT (regexp_full_match(ts_t, '[+-]?[0-9]+') AND regexp_full_match(x_t, '[+-]?[0-9]+')
                       AND regexp_full_match(y_t, '[+-]?[0-9]+')) OR TRY_CAST(ts_t AS BIGINT) IS NULL
               THEN 'not_integer'
             WHEN NOT coalesce(TRY_CAST(x_t AS BIGINT) BETWEEN 0 AND 9 AND TRY_CAST(y_t AS BIGINT) BETWEEN 0 AND 9, false)
               THEN 'out_of_grid'
           END AS reason
    FROM typed
), accepted AS (
    SELECT record_id, bee_id, ts, CAST(x AS INTEGER) AS x, CAST(y AS INTEGER) AS y,
           CAST(x + 10 * y AS INTEGER) AS square_id,
           ts - (((ts % 3) + 3) % 3) AS window_start
    FROM checked WHERE reason IS NULL
)
