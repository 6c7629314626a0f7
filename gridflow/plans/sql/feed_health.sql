{accepted_lines}
, lines AS (
    SELECT CAST(floor(epoch(received_at)) AS BIGINT) AS second, c.bee_id, c.ts, c.reason IS NULL AS accepted
    FROM landing_lines JOIN checked c USING (record_id)
)
SELECT second // 3600 * 3600 AS hour_start, count(*) AS lines, count(*) FILTER (NOT accepted) AS rejected,
       count(DISTINCT bee_id) FILTER (accepted) AS bees,
       quantile_disc(second - ts, 0.5) FILTER (accepted) AS median_delay,
       quantile_disc(second - ts, 0.99) FILTER (accepted) AS p99_delay,
       max(second - ts) FILTER (accepted) AS max_delay
FROM lines GROUP BY hour_start
