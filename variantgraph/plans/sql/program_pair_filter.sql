SELECT * FROM method_comparisons WHERE result IS NOT NULL AND result <> 'NULL' AND program1 = 'P03' AND program2 = 'P06'
