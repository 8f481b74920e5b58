WITH RECURSIVE vv AS (
  SELECT id, program, class FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY program NULLS FIRST, class NULLS FIRST) AS rn
    FROM class_vertices) WHERE rn = 1
  UNION ALL
  SELECT id, NULL, NULL FROM (SELECT src AS id FROM class_edges UNION SELECT dst FROM class_edges)
  WHERE id NOT IN (SELECT id FROM class_vertices)
), ce AS (
  SELECT src AS x, dst AS y FROM class_edges WHERE type IS NULL OR type IS DISTINCT FROM 'none' UNION SELECT dst, src FROM class_edges WHERE type IS NULL OR type IS DISTINCT FROM 'none'
), r(id, c) AS (
  SELECT id, id FROM vv UNION SELECT r.id, ce.y FROM r JOIN ce ON r.c = ce.x
), lab AS (SELECT id, min(c) AS component FROM r GROUP BY id),
col AS (SELECT component, count(DISTINCT program) AS colors FROM lab JOIN vv USING (id) GROUP BY component),
inc AS (SELECT src AS id, type FROM class_edges UNION ALL SELECT dst, type FROM class_edges WHERE dst <> src),
deg AS (SELECT id, count(*) FILTER (WHERE type = 'parametric') AS np, count(*) FILTER (WHERE type = 'subtyping') AS nsub,
               count(*) FILTER (WHERE type = 'overloading') AS nov FROM inc GROUP BY id),
prof AS (SELECT vv.program, colors, coalesce(np, 0) AS np, coalesce(nsub, 0) AS nsub, coalesce(nov, 0) AS nov
         FROM vv JOIN lab USING (id) JOIN col USING (component) LEFT JOIN deg USING (id) WHERE vv.program IS NOT NULL)
SELECT program, count(*) AS k,
       CAST(sum(CASE WHEN colors >= 2 THEN np ELSE 0 END) AS DOUBLE) / count(*) AS pv,
       CAST(sum(CASE WHEN colors >= 2 THEN nsub ELSE 0 END) AS DOUBLE) / count(*) AS sv,
       CAST(sum(CASE WHEN colors >= 2 THEN nov ELSE 0 END) AS DOUBLE) / count(*) AS ov,
       CAST(count(*) FILTER (WHERE colors <= 1 OR (colors >= 2 AND np = 0 AND nsub = 0 AND nov = 0)) AS DOUBLE) / count(*) AS psv
FROM prof GROUP BY program
