WITH um AS (SELECT DISTINCT user_id, CAST(userIndex AS INTEGER) AS user_idx FROM bundle_user_map),
im AS (SELECT DISTINCT business_id AS item_id, CAST(itemIndex AS INTEGER) AS item_idx FROM bundle_item_map),
u AS (SELECT um.user_id, f.features AS uf FROM um JOIN user_factors f ON f.id = um.user_idx),
i AS (SELECT im.item_id, f.features AS vf FROM im JOIN item_factors f ON f.id = im.item_idx),
seen AS (
  SELECT DISTINCT user_id, business_id AS item_id FROM reviews
  WHERE user_id IS NOT NULL AND business_id IS NOT NULL
)
SELECT s.user_id, s.item_id,
       CASE WHEN u.uf IS NOT NULL AND i.vf IS NOT NULL THEN list_dot_product(CAST(u.uf AS DOUBLE[]), CAST(i.vf AS DOUBLE[])) END AS score,
       CASE WHEN u.uf IS NULL THEN 'unknown_user' WHEN i.vf IS NULL THEN 'unknown_item' ELSE 'ok' END AS status
FROM seen s LEFT JOIN u ON u.user_id = s.user_id LEFT JOIN i ON i.item_id = s.item_id
