WITH p AS (SELECT DISTINCT program1, program2 FROM method_comparisons WHERE result IS NOT NULL AND result <> 'NULL')
SELECT program1, program2,
       CAST(row_number() OVER (ORDER BY program1 NULLS FIRST, program2 NULLS FIRST) AS INTEGER) AS pos
FROM p ORDER BY program1 NULLS FIRST, program2 NULLS FIRST LIMIT 10
