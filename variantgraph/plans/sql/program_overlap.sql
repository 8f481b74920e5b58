WITH u AS (
  SELECT DISTINCT prog1, prog2, class1, class2, use, over, ext, ref, ref_ext,
         parametric, subtyping, overloading, total, type
  FROM relation_exports
  WHERE prog1 IS NOT NULL AND prog2 IS NOT NULL AND class1 IS NOT NULL AND class2 IS NOT NULL
    AND total IS NOT NULL
), v AS (
  SELECT prog1 AS program, class1 AS class FROM u UNION SELECT prog2, class2 FROM u
), k AS (SELECT program, count(*) AS k FROM v GROUP BY program)
SELECT prog1 AS program1, prog2 AS program2, count(*) AS n_relations,
       count(DISTINCT class1) AS n_classes1, count(DISTINCT class2) AS n_classes2,
       CAST(count(DISTINCT class1) AS DOUBLE) / any_value(k1.k) AS share1,
       CAST(count(DISTINCT class2) AS DOUBLE) / any_value(k2.k) AS share2
FROM u JOIN k k1 ON k1.program = u.prog1 JOIN k k2 ON k2.program = u.prog2
WHERE u.type IS DISTINCT FROM 'none'
GROUP BY prog1, prog2
