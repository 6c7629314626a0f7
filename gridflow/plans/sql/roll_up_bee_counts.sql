{accepted_lines}
SELECT p.seconds AS period_seconds, ts - (((ts % p.seconds) + p.seconds) % p.seconds) AS period_start, square_id,
       count(*) AS landings, count(DISTINCT bee_id) AS bees
FROM accepted CROSS JOIN (VALUES (900), (3600), (86400)) p(seconds)
GROUP BY ALL
