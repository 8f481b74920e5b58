WITH RECURSIVE u AS (
  SELECT DISTINCT prog1, prog2, class1, class2, use, over, ext, ref, ref_ext,
         parametric, subtyping, overloading, total, type
  FROM relation_exports
  WHERE prog1 IS NOT NULL AND prog2 IS NOT NULL AND class1 IS NOT NULL AND class2 IS NOT NULL
    AND total IS NOT NULL
), v AS (
  SELECT program, class, row_number() OVER (ORDER BY program, class) AS vid
  FROM (SELECT prog1 AS program, class1 AS class FROM u UNION SELECT prog2, class2 FROM u)
), e AS (
  SELECT a.vid AS s, b.vid AS d, u.type
  FROM u JOIN v a ON a.program = u.prog1 AND a.class = u.class1
         JOIN v b ON b.program = u.prog2 AND b.class = u.class2
), ce AS (
  SELECT s AS x, d AS y FROM e WHERE type IS DISTINCT FROM 'none' UNION SELECT d, s FROM e WHERE type IS DISTINCT FROM 'none'
), r(vid, c) AS (
  SELECT vid, vid FROM v UNION SELECT r.vid, ce.y FROM r JOIN ce ON r.c = ce.x
), lab AS (SELECT vid, min(c) AS comp FROM r GROUP BY vid)
SELECT k, m_color, count(*) AS n_components
FROM (SELECT comp, count(*) AS k, count(DISTINCT program) AS m_color FROM lab JOIN v USING (vid) GROUP BY comp)
GROUP BY k, m_color
