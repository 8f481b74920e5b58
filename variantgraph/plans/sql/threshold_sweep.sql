WITH p AS (
  SELECT program1, program2, class1, class2,
         count(*) FILTER (WHERE result = 'USE') AS n_use,
         count(*) FILTER (WHERE result = 'OVERLOADING') AS n_overloading,
         count(*) FILTER (WHERE result = 'EXTENSION') AS n_extension,
         count(*) FILTER (WHERE result = 'REFINEMENT') AS n_refinement,
         count(*) FILTER (WHERE result = 'REFINED_EXTENSION') AS n_refined_extension
  FROM method_comparisons WHERE result IS NOT NULL AND result <> 'NULL'
  GROUP BY program1, program2, class1, class2
), s AS (
  SELECT *,
         CASE WHEN total = 0 THEN NULL ELSE CAST(n_use AS DOUBLE) / total END AS parametric,
         CASE WHEN total = 0 THEN NULL ELSE CAST(n_extension + n_refinement + n_refined_extension AS DOUBLE) / total END AS subtyping,
         CASE WHEN total = 0 THEN NULL ELSE CAST(n_overloading AS DOUBLE) / total END AS overloading
  FROM (SELECT *, n_use + n_overloading + n_extension + n_refinement + n_refined_extension AS total FROM p)
), t AS (SELECT CAST(x AS DOUBLE) AS threshold FROM (VALUES (0.5), (0.6), (0.7), (0.8), (0.9)) v(x))
SELECT threshold, program1, program2,
       CASE WHEN parametric >= threshold THEN 'parametric' WHEN subtyping >= threshold THEN 'subtyping'
            WHEN overloading >= threshold THEN 'overloading' ELSE 'none' END AS type,
       count(*) AS n_relations
FROM s, t
GROUP BY ALL
