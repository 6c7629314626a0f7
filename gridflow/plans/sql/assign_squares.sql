{usable_landings}
SELECT seq, bee_id, ts, square_x, square_y, square_id FROM usable
