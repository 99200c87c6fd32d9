WITH reg AS (
  SELECT * FROM run_records QUALIFY row_number() OVER (PARTITION BY run_dir ORDER BY source_file) = 1
)
SELECT run_dir, source_file, ts, rmse, metrics.precision_at_k AS precision_at_k,
       metrics.recall_at_k AS recall_at_k, metrics.ndcg_at_k AS ndcg_at_k
FROM reg ORDER BY source_file DESC LIMIT 1
