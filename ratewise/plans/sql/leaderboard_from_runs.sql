WITH reg AS (
  SELECT * FROM run_records QUALIFY row_number() OVER (PARTITION BY run_dir ORDER BY source_file) = 1
)
SELECT CAST(row_number() OVER (ORDER BY metrics.ndcg_at_k DESC NULLS LAST, metrics.precision_at_k DESC NULLS LAST, run_dir ASC) AS INTEGER) AS position,
       run_dir, als_hparams.rank AS rank, als_hparams.regParam AS regParam, als_hparams.maxIter AS maxIter,
       metrics.precision_at_k AS precision_at_k, metrics.recall_at_k AS recall_at_k, metrics.ndcg_at_k AS ndcg_at_k
FROM reg WHERE metrics IS NOT NULL
