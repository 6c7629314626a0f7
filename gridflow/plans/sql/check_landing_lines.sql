{accepted_lines}
SELECT record_id, reason IS NULL AS accepted, reason FROM checked
