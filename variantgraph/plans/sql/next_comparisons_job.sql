WITH r AS (
WITH p AS (
  SELECT program1, program2, class1, class2,
         count(*) FILTER (WHERE result = 'USE') AS n_use,
         count(*) FILTER (WHERE result = 'OVERLOADING') AS n_overloading,
         count(*) FILTER (WHERE result = 'EXTENSION') AS n_extension,
         count(*) FILTER (WHERE result = 'REFINEMENT') AS n_refinement,
         count(*) FILTER (WHERE result = 'REFINED_EXTENSION') AS n_refined_extension
  FROM method_comparisons WHERE program1 IS NOT NULL AND program2 IS NOT NULL AND class1 IS NOT NULL
    AND class2 IS NOT NULL AND result IS NOT NULL AND result <> 'NULL'
  GROUP BY program1, program2, class1, class2
), s AS (
  SELECT *,
         CASE WHEN total = 0 THEN NULL ELSE CAST(n_use AS DOUBLE) / total END AS parametric,
         CASE WHEN total = 0 THEN NULL ELSE CAST(n_extension + n_refinement + n_refined_extension AS DOUBLE) / total END AS subtyping,
         CASE WHEN total = 0 THEN NULL ELSE CAST(n_overloading AS DOUBLE) / total END AS overloading
  FROM (SELECT *, n_use + n_overloading + n_extension + n_refinement + n_refined_extension AS total FROM p)
)
SELECT program1, program2, class1, class2, n_use, n_overloading, n_extension, n_refinement,
       n_refined_extension, parametric, subtyping, overloading, total,
       CASE WHEN parametric >= 0.8 THEN 'parametric' WHEN subtyping >= 0.8 THEN 'subtyping'
            WHEN overloading >= 0.8 THEN 'overloading' ELSE 'none' END AS type
FROM s
), k AS (
  SELECT DISTINCT program1, program2, class1, class2 FROM method_comparisons
  WHERE program1 IS NOT NULL AND program2 IS NOT NULL AND class1 IS NOT NULL AND class2 IS NOT NULL
), compared AS (
  SELECT program1 AS p, class1 AS c, program2 AS q, class2 AS d FROM k UNION SELECT program2, class2, program1, class1 FROM k
), related AS (
  SELECT program1 AS p, class1 AS c, program2 AS q, class2 AS d FROM r WHERE type <> 'none'
  UNION SELECT program2, class2, program1, class1 FROM r WHERE type <> 'none'
), third AS (SELECT * FROM related WHERE p <> q OR c <> d)
SELECT x.p AS program1, x.c AS class1, y.p AS program2, y.c AS class2, count(*) AS n_common
FROM third x JOIN third y ON x.q = y.q AND x.d = y.d AND x.p < y.p
WHERE NOT EXISTS (SELECT 1 FROM compared z WHERE z.p = x.p AND z.c = x.c AND z.q = y.p AND z.d = y.c)
GROUP BY ALL
