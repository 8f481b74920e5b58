WITH RECURSIVE vv AS (
  SELECT id, program, class FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY program NULLS FIRST, class NULLS FIRST) AS rn
    FROM class_vertices) WHERE rn = 1
  UNION ALL
  SELECT id, NULL, NULL FROM (SELECT src AS id FROM class_edges UNION SELECT dst FROM class_edges)
  WHERE id NOT IN (SELECT id FROM class_vertices)
), ge AS (
  SELECT e.src, e.dst, a.program FROM class_edges e JOIN vv a ON a.id = e.src JOIN vv b ON b.id = e.dst
  WHERE a.program IS NOT NULL AND a.program = b.program
), ce AS (SELECT src AS x, dst AS y FROM ge UNION SELECT dst, src FROM ge),
r(id, c) AS (SELECT id, id FROM vv WHERE program IS NOT NULL UNION SELECT r.id, ce.y FROM r JOIN ce ON r.c = ce.x),
lab AS (SELECT id, min(c) AS component FROM r GROUP BY id)
SELECT vv.program, count(DISTINCT lab.component) = 1 AND (SELECT count(*) FROM ge WHERE ge.program = vv.program) > 0 AS connected
FROM vv JOIN lab USING (id) GROUP BY vv.program
