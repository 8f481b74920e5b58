WITH RECURSIVE vv AS (
  SELECT id, program, class FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY program NULLS FIRST, class NULLS FIRST) AS rn
    FROM class_vertices) WHERE rn = 1
  UNION ALL
  SELECT id, NULL, NULL FROM (SELECT src AS id FROM class_edges UNION SELECT dst FROM class_edges)
  WHERE id NOT IN (SELECT id FROM class_vertices)
), req AS (
  SELECT request_id, src_id, coalesce(max_hops, 1) AS h FROM path_requests WHERE src_id IN (SELECT id FROM vv)
), se AS (SELECT DISTINCT src, dst FROM class_edges),
r(request_id, id, d, h) AS (
  SELECT request_id, src_id, 0, h FROM req
  UNION SELECT r.request_id, se.dst, r.d + 1, r.h FROM r JOIN se ON se.src = r.id WHERE r.d < r.h
)
SELECT request_id, id, CAST(min(d) AS INTEGER) AS dist FROM r GROUP BY request_id, id
