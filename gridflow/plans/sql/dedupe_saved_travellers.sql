SELECT id, bee_id, square_count
FROM (SELECT id, bee_id, square_count, row_number() OVER (PARTITION BY bee_id ORDER BY id) AS rn
      FROM saved_travellers)
WHERE rn = 1
