WITH s AS (
  SELECT program1 AS program, class1 AS class, used1 AS used FROM method_comparisons
  UNION SELECT program2, class2, used2 FROM method_comparisons
), k AS (SELECT * FROM s WHERE program IS NOT NULL AND class IS NOT NULL AND used IS NOT NULL
), h AS (SELECT class, count(DISTINCT program) AS n_holders FROM k GROUP BY class
), m AS (SELECT DISTINCT class, program, trim(member) AS member FROM (SELECT class, program, unnest(string_split(used, ';')) AS member FROM k)
), u AS (SELECT class, member, list_sort(list(program)) AS programs FROM m WHERE member <> '' GROUP BY class, member)
SELECT class, member, programs, n_holders FROM u JOIN h USING (class) WHERE len(programs) < n_holders
