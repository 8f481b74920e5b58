WITH d AS (SELECT *, count(*) AS c FROM method_comparisons GROUP BY ALL)
SELECT source_file,
       sum(c) AS n_rows,
       coalesce(sum(c) FILTER (WHERE program1 IS NULL OR program2 IS NULL OR class1 IS NULL OR class2 IS NULL), 0) AS n_null_key,
       coalesce(sum(c) FILTER (WHERE result IS NULL OR result = 'NULL'), 0) AS n_no_match,
       coalesce(sum(c) FILTER (WHERE result IS NOT NULL AND result NOT IN ('NULL', 'USE', 'OVERLOADING', 'EXTENSION', 'REFINEMENT', 'REFINED_EXTENSION')), 0) AS n_unknown_label,
       sum(c - 1) AS n_repeated,
       min(compared_at) AS first_at,
       max(compared_at) AS last_at
FROM d GROUP BY source_file
