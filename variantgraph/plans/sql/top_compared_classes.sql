WITH c AS (
  SELECT program1, program2, class1, class2, count(*) AS n
  FROM method_comparisons WHERE result IS NOT NULL AND result <> 'NULL' GROUP BY program1, program2, class1, class2
)
SELECT *, CAST(row_number() OVER (ORDER BY n DESC, program1 NULLS FIRST, program2 NULLS FIRST,
                                   class1 NULLS FIRST, class2 NULLS FIRST) AS INTEGER) AS rank
FROM c ORDER BY n DESC, program1 NULLS FIRST, program2 NULLS FIRST, class1 NULLS FIRST, class2 NULLS FIRST
LIMIT 20
