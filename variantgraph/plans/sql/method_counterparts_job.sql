WITH v AS (
  SELECT *, CASE WHEN isfinite(TRY_CAST(deep AS DOUBLE)) THEN TRY_CAST(deep AS DOUBLE) END AS score
  FROM method_comparisons
  WHERE result IS NOT NULL AND result <> 'NULL' AND program1 <> program2 AND class1 IS NOT NULL
    AND class2 IS NOT NULL AND method1 IS NOT NULL AND method2 IS NOT NULL
), b AS (
  SELECT program1 AS program, class1 AS class, method1 AS method, params1 AS params, program2 AS other_program,
         class2 AS to_class, method2 AS to_method, params2 AS to_params, score FROM v
  UNION ALL
  SELECT program2, class2, method2, params2, program1, class1, method1, params1, score FROM v
)
SELECT * FROM b
QUALIFY row_number() OVER (PARTITION BY program, class, method, params, other_program
                           ORDER BY score DESC NULLS LAST, to_class, to_method, to_params NULLS FIRST) = 1
