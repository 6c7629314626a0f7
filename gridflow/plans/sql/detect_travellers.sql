{usable_landings}
, firsts AS (SELECT bee_id, square_id, min(seq) AS first_seq FROM usable GROUP BY bee_id, square_id)
, ranked AS (SELECT bee_id, first_seq, row_number() OVER (PARTITION BY bee_id ORDER BY first_seq) AS rn FROM firsts)
SELECT r.bee_id, CAST(3 AS BIGINT) AS square_count, r.first_seq AS detected_seq,
       (SELECT min(u.ts) FROM usable u WHERE u.seq = r.first_seq) AS detected_ts
FROM ranked r WHERE rn = 3
