SELECT
  (SELECT count(*) FROM class_vertices) AS n_vertex_rows,
  (SELECT count(DISTINCT id) FROM class_vertices) AS n_ids,
  (SELECT count(*) FROM (SELECT id FROM class_vertices GROUP BY id
                         HAVING count(DISTINCT (coalesce(program, chr(0) || 'null'), coalesce(class, chr(0) || 'null'))) > 1)) AS n_conflicting_ids,
  (SELECT count(*) FROM class_edges) AS n_edges,
  (SELECT count(*) FROM class_edges WHERE src NOT IN (SELECT id FROM class_vertices)
                                       OR dst NOT IN (SELECT id FROM class_vertices)) AS n_dangling,
  (SELECT count(*) FROM class_edges WHERE src = dst) AS n_self_loops,
  (SELECT coalesce(sum(c - 1), 0) FROM (SELECT count(*) AS c FROM class_edges GROUP BY src, dst, type)) AS n_repeated_edges,
  (SELECT count(*) FROM class_edges WHERE type IS NULL OR type NOT IN ('parametric', 'subtyping', 'overloading', 'none')) AS n_unknown_type
