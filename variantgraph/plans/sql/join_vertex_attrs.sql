WITH vv AS (
  SELECT id, program, class FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY program NULLS FIRST, class NULLS FIRST) AS rn
    FROM class_vertices) WHERE rn = 1
  UNION ALL
  SELECT id, NULL, NULL FROM (SELECT src AS id FROM class_edges UNION SELECT dst FROM class_edges)
  WHERE id NOT IN (SELECT id FROM class_vertices)
)
SELECT vv.id, vv.program, vv.class, o.n_out
FROM vv LEFT JOIN (SELECT src AS id, count(*) AS n_out FROM class_edges GROUP BY src) o USING (id)
