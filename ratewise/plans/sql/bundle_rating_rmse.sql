WITH cur AS (
  SELECT * FROM reviews
  QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY loaded_at DESC) = 1
),
ratings AS (
  SELECT review_id, user_id, business_id AS item_id, CAST(stars AS DOUBLE) AS rating, review_date
  FROM cur WHERE user_id IS NOT NULL AND business_id IS NOT NULL AND stars IS NOT NULL
),
um AS (SELECT DISTINCT user_id, CAST(userIndex AS INTEGER) AS user_idx FROM bundle_user_map),
im AS (SELECT DISTINCT business_id AS item_id, CAST(itemIndex AS INTEGER) AS item_idx FROM bundle_item_map),
u AS (SELECT um.user_id, f.features AS uf FROM um JOIN user_factors f ON f.id = um.user_idx),
i AS (SELECT im.item_id, f.features AS vf FROM im JOIN item_factors f ON f.id = im.item_idx),
scored AS (
  SELECT r.rating, list_dot_product(CAST(u.uf AS DOUBLE[]), CAST(i.vf AS DOUBLE[])) AS score FROM ratings r JOIN u ON u.user_id = r.user_id JOIN i ON i.item_id = r.item_id
)
SELECT sqrt(avg((rating - score) * (rating - score))) AS rmse, avg(abs(rating - score)) AS mae, count(*) AS n FROM scored
