WITH u AS (
  SELECT DISTINCT prog1, prog2, class1, class2, use, over, ext, ref, ref_ext,
         parametric, subtyping, overloading, total, type
  FROM relation_exports
  WHERE prog1 IS NOT NULL AND prog2 IS NOT NULL AND class1 IS NOT NULL AND class2 IS NOT NULL
    AND total IS NOT NULL
)
SELECT prog1 AS src_program, class1 AS src_class, prog2 AS dst_program, class2 AS dst_class, type FROM u
