WITH cur AS (
  SELECT * FROM reviews
  QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY loaded_at DESC) = 1
),
ratings AS (
  SELECT review_id, user_id, business_id AS item_id, CAST(stars AS DOUBLE) AS rating, review_date
  FROM cur WHERE user_id IS NOT NULL AND business_id IS NOT NULL AND stars IS NOT NULL
),
stats AS (
  SELECT item_id, count(*) AS cnt, avg(rating) AS mean_rating, stddev_pop(rating) AS std_rating,
         avg(CASE WHEN rating >= 3.5 THEN 1.0 ELSE 0.0 END) AS positive_share
  FROM ratings GROUP BY item_id
)
SELECT s.item_id AS business_id, b.name, b.city, s.cnt, s.mean_rating, s.std_rating, s.positive_share
FROM stats s LEFT JOIN businesses b ON b.business_id = s.item_id
