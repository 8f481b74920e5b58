SELECT DISTINCT program1, program2 FROM method_comparisons WHERE result IS NOT NULL AND result <> 'NULL'
