WITH u AS (
  SELECT DISTINCT prog1, prog2, class1, class2, use, over, ext, ref, ref_ext,
         parametric, subtyping, overloading, total, type
  FROM relation_exports
  WHERE prog1 IS NOT NULL AND prog2 IS NOT NULL AND class1 IS NOT NULL AND class2 IS NOT NULL
    AND total IS NOT NULL
)
SELECT prog1 AS program1, prog2 AS program2,
       count(*) FILTER (WHERE type = 'parametric') AS n_parametric,
       count(*) FILTER (WHERE type = 'subtyping') AS n_subtyping,
       count(*) FILTER (WHERE type = 'overloading') AS n_overloading,
       count(*) FILTER (WHERE type = 'none') AS n_none,
       count(DISTINCT (class1, class2)) AS n_class_pairs
FROM u GROUP BY prog1, prog2
