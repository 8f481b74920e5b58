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
), lab AS (SELECT id, min(c) AS component FROM r GROUP BY id), sz AS (
  SELECT component, count(*) AS k, count(DISTINCT program) AS m_color FROM lab JOIN vv USING (id) GROUP BY component
), ec AS (
  SELECT lab.component, count(*) AS n_edges,
         count(*) FILTER (WHERE type = 'parametric') AS n_parametric,
         count(*) FILTER (WHERE type = 'subtyping') AS n_subtyping,
         count(*) FILTER (WHERE type = 'overloading') AS n_overloading,
         count(*) FILTER (WHERE type = 'none') AS n_none
  FROM class_edges JOIN lab ON lab.id = class_edges.src GROUP BY lab.component
), sc AS (
  SELECT component AS group_id, k, m_color, coalesce(n_edges, 0) AS n_edges,
         coalesce(n_parametric, 0) AS n_parametric, coalesce(n_subtyping, 0) AS n_subtyping,
         coalesce(n_overloading, 0) AS n_overloading, coalesce(n_none, 0) AS n_none
  FROM sz LEFT JOIN ec USING (component)
)
SELECT group_id, m_color FROM sc
