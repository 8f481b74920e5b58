WITH vv AS (
  SELECT id, program, class FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY program NULLS FIRST, class NULLS FIRST) AS rn
    FROM class_vertices) WHERE rn = 1
  UNION ALL
  SELECT id, NULL, NULL FROM (SELECT src AS id FROM class_edges UNION SELECT dst FROM class_edges)
  WHERE id NOT IN (SELECT id FROM class_vertices)
), k AS (SELECT id FROM vv WHERE program IN ('P01', 'P02'))
SELECT src, dst, type FROM class_edges WHERE src IN (SELECT id FROM k) AND dst IN (SELECT id FROM k)
