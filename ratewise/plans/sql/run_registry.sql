WITH reg AS (
  SELECT * FROM run_records QUALIFY row_number() OVER (PARTITION BY run_dir ORDER BY source_file) = 1
)
SELECT run_dir, ts, k, pos_thresh, als_hparams.rank AS rank, als_hparams.regParam AS regParam,
       als_hparams.maxIter AS maxIter, metrics.precision_at_k AS precision_at_k,
       metrics.recall_at_k AS recall_at_k, metrics.ndcg_at_k AS ndcg_at_k, rmse, counts.users AS users,
       source_file, (metrics.ndcg_at_k IS NOT NULL AND metrics.precision_at_k IS NOT NULL) AS has_ranking
FROM reg
