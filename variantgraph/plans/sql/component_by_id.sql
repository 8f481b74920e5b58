WITH RECURSIVE vv AS (
  SELECT id, program, class FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY program NULLS FIRST, class NULLS FIRST) AS rn
    FROM class_vertices) WHERE rn = 1
  UNION ALL
  SELECT id, NULL, NULL FROM (SELECT src AS id FROM class_edges UNION SELECT dst FROM class_edges)
  WHERE id NOT IN (SELECT id FROM class_vertices)
), ce AS (
  SELECT src AS x, dst AS y FROM class_edges WHERE TRUE UNION SELECT dst, src FROM class_edges WHERE TRUE
), r(id, c) AS (
  SELECT id, id FROM vv UNION SELECT r.id, ce.y FROM r JOIN ce ON r.c = ce.x
), lab AS (SELECT id, min(c) AS component FROM r GROUP BY id)
SELECT component AS label, id FROM lab WHERE component IN (SELECT dst_id FROM path_requests WHERE dst_id IS NOT NULL)
