WITH vv AS (
  SELECT id, program, class FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY program NULLS FIRST, class NULLS FIRST) AS rn
    FROM class_vertices) WHERE rn = 1
  UNION ALL
  SELECT id, NULL, NULL FROM (SELECT src AS id FROM class_edges UNION SELECT dst FROM class_edges)
  WHERE id NOT IN (SELECT id FROM class_vertices)
), p AS (SELECT src AS id, dst AS nbr FROM class_edges UNION SELECT dst, src FROM class_edges)
SELECT vv.id, coalesce(list_sort(list(p.nbr) FILTER (WHERE p.nbr IS NOT NULL)), []::BIGINT[]) AS neighbors
FROM vv LEFT JOIN p USING (id) GROUP BY vv.id
