WITH vv AS (
  SELECT id, program, class FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY program NULLS FIRST, class NULLS FIRST) AS rn
    FROM class_vertices) WHERE rn = 1
  UNION ALL
  SELECT id, NULL, NULL FROM (SELECT src AS id FROM class_edges UNION SELECT dst FROM class_edges)
  WHERE id NOT IN (SELECT id FROM class_vertices)
), inc AS (
  SELECT src AS id, type FROM class_edges UNION ALL SELECT dst, type FROM class_edges WHERE dst <> src
)
SELECT vv.id,
       (SELECT count(*) FROM inc WHERE inc.id = vv.id AND type = 'parametric') AS n_parametric,
       (SELECT count(*) FROM inc WHERE inc.id = vv.id AND type = 'subtyping') AS n_subtyping,
       (SELECT count(*) FROM inc WHERE inc.id = vv.id AND type = 'overloading') AS n_overloading
FROM vv
