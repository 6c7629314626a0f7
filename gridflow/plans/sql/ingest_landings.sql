{accepted_lines}
SELECT record_id, bee_id, ts, x, y, square_id FROM accepted
