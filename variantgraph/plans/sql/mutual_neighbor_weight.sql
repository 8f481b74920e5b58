WITH te AS (
  SELECT DISTINCT least(src, dst) AS a, greatest(src, dst) AS b FROM class_edges
  WHERE src <> dst
), tb AS (SELECT a AS x, b AS y FROM te UNION ALL SELECT b, a FROM te),
tri AS (
  SELECT p.a, p.b, q.b AS c FROM te p JOIN te q ON q.a = p.a AND q.b > p.b JOIN te r ON r.a = p.b AND r.b = q.b
)
SELECT te.a, te.b,
       (SELECT count(*) FROM tb x JOIN tb y ON x.y = y.y WHERE x.x = te.a AND y.x = te.b) AS common,
       CAST(floor(1000 / ((SELECT count(*) FROM tb x JOIN tb y ON x.y = y.y WHERE x.x = te.a AND y.x = te.b) + 1)) AS BIGINT) AS weight
FROM te
