WITH um AS (SELECT DISTINCT user_id, CAST(userIndex AS INTEGER) AS user_idx FROM bundle_user_map),
im AS (SELECT DISTINCT business_id AS item_id, CAST(itemIndex AS INTEGER) AS item_idx FROM bundle_item_map),
u AS (SELECT um.user_id, f.features AS uf FROM um JOIN user_factors f ON f.id = um.user_idx),
i AS (SELECT im.item_id, f.features AS vf FROM im JOIN item_factors f ON f.id = im.item_idx),
seen AS (
  SELECT DISTINCT user_id, business_id AS item_id FROM reviews
  WHERE user_id IS NOT NULL AND business_id IS NOT NULL
),
scored AS (
  SELECT u.user_id, i.item_id, list_dot_product(CAST(u.uf AS DOUBLE[]), CAST(i.vf AS DOUBLE[])) AS score
  FROM u CROSS JOIN i ANTI JOIN seen s ON s.user_id = u.user_id AND s.item_id = i.item_id
),
recs AS (
  SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id DESC) AS INTEGER) AS rank, item_id, score FROM scored QUALIFY rank <= 10
)
SELECT r.user_id, r.rank, r.item_id, r.score, b.name
FROM recs r LEFT JOIN businesses b ON b.business_id = r.item_id
