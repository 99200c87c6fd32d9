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
seen AS (
  SELECT DISTINCT user_id, business_id AS item_id FROM reviews
  WHERE user_id IS NOT NULL AND business_id IS NOT NULL
),
cohort AS (
  SELECT DISTINCT regexp_replace(user_id, '^\s+|\s+$', '', 'g') AS user_id FROM user_cohort
  WHERE user_id IS NOT NULL AND regexp_replace(user_id, '^\s+|\s+$', '', 'g') <> ''
),
pop AS (SELECT item_id, count(*) AS cnt FROM ratings GROUP BY item_id),
model_scored AS (
  SELECT u.user_id, i.item_id, list_dot_product(CAST(u.uf AS DOUBLE[]), CAST(i.vf AS DOUBLE[])) AS score
  FROM u SEMI JOIN cohort c ON c.user_id = u.user_id
  CROSS JOIN i ANTI JOIN seen s ON s.user_id = u.user_id AND s.item_id = i.item_id
),
cold AS (SELECT user_id FROM cohort ANTI JOIN u USING (user_id)),
pop_scored AS (
  SELECT c.user_id, p.item_id, CAST(p.cnt AS DOUBLE) AS score
  FROM cold c CROSS JOIN pop p ANTI JOIN seen s ON s.user_id = c.user_id AND s.item_id = p.item_id
)
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id DESC) AS INTEGER) AS rank, item_id, score, 'model' AS source FROM model_scored QUALIFY rank <= 10
UNION ALL
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id DESC) AS INTEGER) AS rank, item_id, score, 'popular' AS source FROM pop_scored QUALIFY rank <= 10
