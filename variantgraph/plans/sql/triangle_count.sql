WITH vv AS (
  SELECT id, program, class FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY program NULLS FIRST, class NULLS FIRST) AS rn
    FROM class_vertices) WHERE rn = 1
  UNION ALL
  SELECT id, NULL, NULL FROM (SELECT src AS id FROM class_edges UNION SELECT dst FROM class_edges)
  WHERE id NOT IN (SELECT id FROM class_vertices)
), te AS (
  SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM class_edges
  WHERE src <> dst AND type IN ('parametric', 'subtyping', 'overloading')
), tb AS (SELECT a AS x, b AS y FROM te UNION ALL SELECT b, a FROM te),
tri AS (
  SELECT p.a, p.b, q.b AS c FROM te p JOIN te q ON q.a = p.a AND q.b > p.b JOIN te r ON r.a = p.b AND r.b = q.b
),
per AS (SELECT a AS id FROM tri UNION ALL SELECT b FROM tri UNION ALL SELECT c FROM tri)
SELECT vv.id, (SELECT count(*) FROM per WHERE per.id = vv.id) AS triangles FROM vv
