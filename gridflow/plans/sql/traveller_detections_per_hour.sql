{usable_landings}
, firsts AS (SELECT bee_id, square_id, min(seq) AS first_seq FROM usable GROUP BY bee_id, square_id)
, ranked AS (SELECT bee_id, first_seq, row_number() OVER (PARTITION BY bee_id ORDER BY first_seq) AS rn FROM firsts)
, det AS (
    SELECT r.bee_id, (SELECT min(u.ts) FROM usable u WHERE u.seq = r.first_seq) AS detected_ts
    FROM ranked r WHERE rn = 3
), per_hour AS (
    SELECT detected_ts - (((detected_ts % 3600) + 3600) % 3600) AS hour_start, count(*) AS travellers
    FROM det GROUP BY 1
)
SELECT hour_start, travellers, sum(travellers) OVER (ORDER BY hour_start) AS total_travellers FROM per_hour
