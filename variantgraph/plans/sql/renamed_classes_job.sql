WITH s AS (
  SELECT program1 AS program, class1 AS class, method1 AS method, params1 AS params FROM method_comparisons
  UNION SELECT program2, class2, method2, params2 FROM method_comparisons
), k AS (SELECT * FROM s WHERE program IS NOT NULL AND class IS NOT NULL AND method IS NOT NULL
), n AS (SELECT program, class, count(*) AS n FROM k GROUP BY program, class
), c AS (
  SELECT a.program AS program1, a.class AS class1, b.program AS program2, b.class AS class2, count(*) AS n_common
  FROM k a JOIN k b ON a.method = b.method AND a.params IS NOT DISTINCT FROM b.params
  WHERE a.program < b.program AND trim(a.class) <> trim(b.class)
  GROUP BY ALL HAVING count(*) >= 2
)
SELECT program1, class1, program2, class2, n_common, n_common / (a.n + b.n - n_common) AS similarity
FROM c JOIN n a ON a.program = program1 AND a.class = class1 JOIN n b ON b.program = program2 AND b.class = class2
WHERE n_common / (a.n + b.n - n_common) >= 0.8
