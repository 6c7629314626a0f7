SELECT bee_id, square_count FROM saved_travellers
