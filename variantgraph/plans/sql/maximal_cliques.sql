WITH RECURSIVE vv AS (
  SELECT id, program, class FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY program NULLS FIRST, class NULLS FIRST) AS rn
    FROM class_vertices) WHERE rn = 1
  UNION ALL
  SELECT id, NULL, NULL FROM (SELECT src AS id FROM class_edges UNION SELECT dst FROM class_edges)
  WHERE id NOT IN (SELECT id FROM class_vertices)
), te AS (
  SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM class_edges WHERE src <> dst
), adj AS (SELECT a AS x, b AS y FROM te UNION ALL SELECT b, a FROM te),
nb AS (SELECT x, list(y) AS ys FROM adj GROUP BY x),
c(members, last) AS (
  SELECT [id], id FROM vv
  UNION ALL
  SELECT list_append(c.members, t.b), t.b
  FROM c JOIN te t ON t.a = c.last JOIN nb ON nb.x = t.b
  WHERE list_has_all(nb.ys, c.members)
), ext AS (
  SELECT DISTINCT c.members FROM c JOIN nb f ON f.x = c.members[1]
  JOIN nb w ON list_contains(f.ys, w.x)
  WHERE NOT list_contains(c.members, w.x) AND list_has_all(w.ys, c.members)
), maximal AS (
  SELECT members, CAST(len(members) AS INTEGER) AS size FROM c
  WHERE members NOT IN (SELECT members FROM ext)
)
SELECT members, size FROM maximal
