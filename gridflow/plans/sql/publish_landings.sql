SELECT DISTINCT seq, CAST(NULL AS VARCHAR) AS record_key,
       bee_id || ',' || CAST(ts AS VARCHAR) || ',' || CAST(CAST(floor(x) AS BIGINT) AS VARCHAR) || ','
              || CAST(CAST(floor(y) AS BIGINT) AS VARCHAR) AS line
FROM landings
WHERE bee_id IS NOT NULL AND ts IS NOT NULL AND x IS NOT NULL AND y IS NOT NULL
