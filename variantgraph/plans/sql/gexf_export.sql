WITH u AS (
  SELECT DISTINCT prog1, prog2, class1, class2, use, over, ext, ref, ref_ext,
         parametric, subtyping, overloading, total, type
  FROM relation_exports
  WHERE prog1 IS NOT NULL AND prog2 IS NOT NULL AND class1 IS NOT NULL AND class2 IS NOT NULL
    AND total IS NOT NULL
), v AS (SELECT prog1 AS program, class1 AS class FROM u UNION SELECT prog2, class2 FROM u)
SELECT 'node' AS element, '(' || program || ',' || class || ')' AS label, CAST(NULL AS VARCHAR) AS source, CAST(NULL AS VARCHAR) AS target FROM v
UNION ALL
SELECT 'edge', type, '(' || prog1 || ',' || class1 || ')', '(' || prog2 || ',' || class2 || ')' FROM u
