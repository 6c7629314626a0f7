{accepted_lines}
, received AS (SELECT record_id, CAST(floor(epoch(received_at)) AS BIGINT) AS second FROM landing_lines)
, counted AS (
    SELECT window_start, square_id, count(*) FILTER (second < window_start + 3) AS first_count, count(*) AS final_count
    FROM accepted JOIN received USING (record_id)
    WHERE second < window_start + 3 + 300
    GROUP BY window_start, square_id
), windows AS (
    SELECT unnest(generate_series(min(second) // 3 * 3, max(second) // 3 * 3, 3)) AS window_start FROM received
)
SELECT w.window_start, CAST(s.range AS INTEGER) AS square_id, coalesce(first_count, 0) AS first_count,
       coalesce(final_count, 0) AS final_count
FROM windows w CROSS JOIN range(100) s
LEFT JOIN counted c ON c.window_start = w.window_start AND c.square_id = s.range
