WITH cur AS (
  SELECT * FROM reviews
  QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY loaded_at DESC) = 1
),
ratings AS (
  SELECT review_id, user_id, business_id AS item_id, CAST(stars AS DOUBLE) AS rating, review_date
  FROM cur WHERE user_id IS NOT NULL AND business_id IS NOT NULL AND stars IS NOT NULL
),
per_item AS (SELECT item_id, count(*) AS cnt, avg(rating) AS mean_rating FROM ratings GROUP BY item_id),
cities AS (SELECT business_id, lower(trim(city)) AS city_key FROM businesses WHERE city IS NOT NULL)
SELECT c.city_key, CAST(row_number() OVER (PARTITION BY c.city_key ORDER BY p.cnt DESC, p.item_id DESC) AS INTEGER) AS rank,
       p.item_id AS business_id, p.cnt, p.mean_rating
FROM per_item p JOIN cities c ON c.business_id = p.item_id
QUALIFY rank <= 10
