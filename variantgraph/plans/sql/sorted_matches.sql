WITH c AS (
  SELECT program1, program2, class1, class2, result, count(*) AS n
  FROM method_comparisons WHERE result IS NOT NULL AND result <> 'NULL'
  GROUP BY program1, program2, class1, class2, result
)
SELECT *, row_number() OVER (ORDER BY program1 NULLS FIRST, program2 NULLS FIRST, class1 NULLS FIRST,
                                      class2 NULLS FIRST, result NULLS FIRST) AS pos
FROM c
