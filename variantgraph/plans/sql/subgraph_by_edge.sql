WITH vv AS (
  SELECT id, program, class FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY program NULLS FIRST, class NULLS FIRST) AS rn
    FROM class_vertices) WHERE rn = 1
  UNION ALL
  SELECT id, NULL, NULL FROM (SELECT src AS id FROM class_edges UNION SELECT dst FROM class_edges)
  WHERE id NOT IN (SELECT id FROM class_vertices)
)
SELECT e.src, e.dst, e.type, (SELECT count(*) FROM vv) AS n_vertices
FROM class_edges e JOIN vv a ON a.id = e.src JOIN vv b ON b.id = e.dst
WHERE (e.type IS NULL OR e.type IS DISTINCT FROM 'none') AND a.program = 'P03' AND b.program = 'P06'
