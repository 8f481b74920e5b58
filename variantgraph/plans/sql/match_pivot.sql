SELECT program1, program2, class1, class2,
         count(*) FILTER (WHERE result = 'USE') AS n_use,
         count(*) FILTER (WHERE result = 'OVERLOADING') AS n_overloading,
         count(*) FILTER (WHERE result = 'EXTENSION') AS n_extension,
         count(*) FILTER (WHERE result = 'REFINEMENT') AS n_refinement,
         count(*) FILTER (WHERE result = 'REFINED_EXTENSION') AS n_refined_extension
  FROM method_comparisons WHERE result IS NOT NULL AND result <> 'NULL'
  GROUP BY program1, program2, class1, class2
