{accepted_lines}
SELECT coalesce(reason, 'accepted') AS outcome, count(*) AS lines FROM checked GROUP BY 1
