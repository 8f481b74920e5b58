WITH v AS (
  SELECT program1, program2, class1, class2, method1, method2, params1, params2, compared_at AS moment, min(result) AS label
  FROM method_comparisons
  WHERE program1 IS NOT NULL AND program2 IS NOT NULL AND class1 IS NOT NULL AND class2 IS NOT NULL AND result IS NOT NULL
  GROUP BY ALL
), w AS (
  SELECT *, lead(moment) OVER (PARTITION BY program1, program2, class1, class2, method1, method2, params1, params2 ORDER BY moment) AS ended FROM v
), t AS (SELECT DISTINCT program1, program2, class1, class2, moment FROM v
), c AS (
  SELECT program1, program2, class1, class2, t.moment,
         count(*) FILTER (WHERE label <> 'NULL') AS matches,
         count(*) FILTER (WHERE label = 'USE') AS p,
         count(*) FILTER (WHERE label IN ('EXTENSION', 'REFINEMENT', 'REFINED_EXTENSION')) AS s,
         count(*) FILTER (WHERE label = 'OVERLOADING') AS o
  FROM t JOIN w USING (program1, program2, class1, class2)
  WHERE w.moment <= t.moment AND (ended IS NULL OR ended > t.moment)
  GROUP BY ALL
), y AS (
  SELECT program1, program2, class1, class2, moment,
         CASE WHEN matches = 0 THEN NULL WHEN p / nullif(p + s + o, 0) >= 0.8 THEN 'parametric' WHEN s / nullif(p + s + o, 0) >= 0.8 THEN 'subtyping'
              WHEN o / nullif(p + s + o, 0) >= 0.8 THEN 'overloading' ELSE 'none' END AS type
  FROM c
), b AS (
  SELECT *, lag(type) OVER (PARTITION BY program1, program2, class1, class2 ORDER BY moment) AS earlier FROM y
), e AS (
  SELECT program1, program2, class1, class2, type, moment AS valid_from,
         lead(moment) OVER (PARTITION BY program1, program2, class1, class2 ORDER BY moment) AS valid_to
  FROM b WHERE type IS DISTINCT FROM earlier
)
SELECT * FROM e WHERE type IS NOT NULL
