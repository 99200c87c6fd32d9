WITH d AS (
  SELECT CAST(date_trunc('month', timezone('UTC', review_date)) AS DATE) AS month,
         epoch_us(loaded_at) - epoch_us(review_date) AS delay
  FROM reviews
)
SELECT month, count(*) AS rows, count(*) FILTER (WHERE delay > 30 * 86400000000) AS late_rows,
       CAST(max(floor(delay / 86400000000.0)) AS BIGINT) AS max_delay_days
FROM d GROUP BY month
