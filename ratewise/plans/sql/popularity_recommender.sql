WITH cur AS (
  SELECT * FROM reviews
  QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY loaded_at DESC) = 1
),
ratings AS (
  SELECT review_id, user_id, business_id AS item_id, CAST(stars AS DOUBLE) AS rating, review_date
  FROM cur WHERE user_id IS NOT NULL AND business_id IS NOT NULL AND stars IS NOT NULL
),
pop AS (SELECT item_id, count(*) AS cnt FROM ratings GROUP BY item_id),
users AS (SELECT DISTINCT user_id FROM ratings),
rated AS (SELECT DISTINCT user_id, item_id FROM ratings),
cand AS (
  SELECT u.user_id, p.item_id, CAST(p.cnt AS DOUBLE) AS score
  FROM users u CROSS JOIN pop p ANTI JOIN rated r ON r.user_id = u.user_id AND r.item_id = p.item_id
)
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id DESC) AS INTEGER) AS rank, item_id, score FROM cand QUALIFY rank <= 10
