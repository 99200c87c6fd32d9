WITH reg AS (
  SELECT * FROM run_records QUALIFY row_number() OVER (PARTITION BY run_dir ORDER BY source_file) = 1
)
SELECT run_dir, printf('%.3f', rmse) AS rmse_txt, printf('%.3f', p_at_10) AS p_at_10_txt,
       printf('%.3f', map_at_10) AS map_at_10_txt
FROM reg WHERE rmse IS NOT NULL OR p_at_10 IS NOT NULL OR map_at_10 IS NOT NULL
