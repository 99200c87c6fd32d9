WITH reg AS (
  SELECT * FROM run_records QUALIFY row_number() OVER (PARTITION BY run_dir ORDER BY source_file) = 1
)
SELECT run_dir, metrics.ndcg_at_k AS ndcg_at_k, metrics.precision_at_k AS precision_at_k,
       metrics.recall_at_k AS recall_at_k, als_hparams.rank AS rank, als_hparams.regParam AS regParam,
       als_hparams.maxIter AS maxIter
FROM reg WHERE metrics.ndcg_at_k IS NOT NULL AND metrics.precision_at_k IS NOT NULL
ORDER BY metrics.ndcg_at_k DESC, metrics.precision_at_k DESC, run_dir ASC LIMIT 1
