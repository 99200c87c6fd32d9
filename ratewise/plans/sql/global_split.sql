WITH cur AS (
  SELECT * FROM reviews
  QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY loaded_at DESC) = 1
),
ratings AS (
  SELECT review_id, user_id, business_id AS item_id, CAST(stars AS DOUBLE) AS rating, review_date
  FROM cur WHERE user_id IS NOT NULL AND business_id IS NOT NULL AND stars IS NOT NULL
)
-- train when the first 13 hex digits of md5(user:item:42), read as a fraction of 2^52, are below 0.8
SELECT user_id, item_id, rating,
       CASE WHEN substr(md5(user_id || ':' || item_id || ':42'), 1, 13) < 'ccccccccccccd' THEN 'train' ELSE 'test' END AS side
FROM ratings
