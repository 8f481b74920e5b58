WITH vv AS (
  SELECT id, program, class FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY program NULLS FIRST, class NULLS FIRST) AS rn
    FROM class_vertices) WHERE rn = 1
  UNION ALL
  SELECT id, NULL, NULL FROM (SELECT src AS id FROM class_edges UNION SELECT dst FROM class_edges)
  WHERE id NOT IN (SELECT id FROM class_vertices)
), s AS (SELECT DISTINCT src_id AS seed FROM path_requests WHERE src_id IN (SELECT id FROM vv)),
m AS (
  SELECT seed, seed AS id FROM s
  UNION SELECT s.seed, e.dst FROM s JOIN class_edges e ON e.src = s.seed
  UNION SELECT s.seed, e.src FROM s JOIN class_edges e ON e.dst = s.seed
)
SELECT s.seed,
       (SELECT count(*) FROM m WHERE m.seed = s.seed) AS n_members,
       (SELECT count(*) FROM class_edges e JOIN m a ON a.id = e.src JOIN m b ON b.id = e.dst
        WHERE a.seed = s.seed AND b.seed = s.seed) AS n_edges
FROM s
