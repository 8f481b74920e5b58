SELECT id, program, class, true AS in_vertices FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY program NULLS FIRST, class NULLS FIRST) AS rn
  FROM class_vertices) WHERE rn = 1
UNION ALL
SELECT id, NULL, NULL, false FROM (SELECT src AS id FROM class_edges UNION SELECT dst FROM class_edges)
WHERE id NOT IN (SELECT id FROM class_vertices)
