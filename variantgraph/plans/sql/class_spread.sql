WITH u AS (
  SELECT DISTINCT prog1, prog2, class1, class2, use, over, ext, ref, ref_ext,
         parametric, subtyping, overloading, total, type
  FROM relation_exports
  WHERE prog1 IS NOT NULL AND prog2 IS NOT NULL AND class1 IS NOT NULL AND class2 IS NOT NULL
    AND total IS NOT NULL
), v AS (
  SELECT prog1 AS program, class1 AS class FROM u UNION SELECT prog2, class2 FROM u
), s AS (
  SELECT prog1, prog2, class1 AS class FROM u
  WHERE type IS DISTINCT FROM 'none' AND class1 = class2 AND prog1 <> prog2
), l AS (
  SELECT class, count(DISTINCT program) AS n_linked_programs FROM (
    SELECT class, prog1 AS program FROM s UNION ALL SELECT class, prog2 FROM s
  ) GROUP BY class
), r AS (SELECT class, count(*) AS n_relations FROM s GROUP BY class)
SELECT h.class, h.n_programs, coalesce(l.n_linked_programs, 0) AS n_linked_programs,
       coalesce(r.n_relations, 0) AS n_relations
FROM (SELECT class, count(DISTINCT program) AS n_programs FROM v GROUP BY class) h
LEFT JOIN l USING (class) LEFT JOIN r USING (class)
