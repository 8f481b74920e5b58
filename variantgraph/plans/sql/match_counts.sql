SELECT program1, program2, class1, class2, result, count(*) AS n
FROM method_comparisons WHERE result IS NOT NULL AND result <> 'NULL'
GROUP BY program1, program2, class1, class2, result
