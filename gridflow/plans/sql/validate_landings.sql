SELECT DISTINCT seq,
       CASE WHEN bee_id IS NULL OR ts IS NULL OR x IS NULL OR y IS NULL THEN 'missing'
            WHEN NOT (x >= 0 AND x < 10 AND y >= 0 AND y < 10) THEN 'out_of_grid' END IS NULL AS accepted,
       CASE WHEN bee_id IS NULL OR ts IS NULL OR x IS NULL OR y IS NULL THEN 'missing'
            WHEN NOT (x >= 0 AND x < 10 AND y >= 0 AND y < 10) THEN 'out_of_grid' END AS reason
FROM landings
