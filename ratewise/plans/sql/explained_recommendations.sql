WITH um AS (SELECT DISTINCT user_id, CAST(userIndex AS INTEGER) AS user_idx FROM bundle_user_map),
im AS (SELECT DISTINCT business_id AS item_id, CAST(itemIndex AS INTEGER) AS item_idx FROM bundle_item_map),
u AS (SELECT um.user_id, CAST(f.features AS DOUBLE[]) AS uf FROM um JOIN user_factors f ON f.id = um.user_idx),
i AS (SELECT im.item_id, CAST(f.features AS DOUBLE[]) AS vf FROM im JOIN item_factors f ON f.id = im.item_idx),
seen AS (SELECT DISTINCT user_id, business_id AS item_id FROM reviews
         WHERE user_id IS NOT NULL AND business_id IS NOT NULL),
recs AS (
  SELECT u.user_id, i.item_id, list_dot_product(u.uf, i.vf) AS score,
         CAST(row_number() OVER (PARTITION BY u.user_id ORDER BY list_dot_product(u.uf, i.vf) DESC, i.item_id DESC)
              AS INTEGER) AS rank
  FROM u CROSS JOIN i ANTI JOIN seen s ON s.user_id = u.user_id AND s.item_id = i.item_id
  QUALIFY rank <= 10),
units AS (SELECT item_id, vf, sqrt(list_dot_product(vf, vf)) AS length FROM i WHERE list_dot_product(vf, vf) > 0),
current AS (
  SELECT * FROM reviews QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY loaded_at DESC) = 1),
liked AS (
  SELECT DISTINCT user_id, business_id AS item_id FROM current
  WHERE user_id IS NOT NULL AND business_id IS NOT NULL AND stars >= 3.5 AND NOT isnan(stars)),
reasons AS (
  SELECT r.user_id, r.item_id, l.item_id AS reason_id,
         round(list_dot_product(a.vf, b.vf) / (a.length * b.length), 6) AS similarity
  FROM recs r JOIN units a ON a.item_id = r.item_id JOIN liked l ON l.user_id = r.user_id
  JOIN units b ON b.item_id = l.item_id
  QUALIFY row_number() OVER (PARTITION BY r.user_id, r.item_id ORDER BY similarity DESC, reason_id DESC) = 1)
SELECT r.user_id, r.rank, r.item_id, n.name AS item_name, r.score, w.reason_id, m.name AS reason_name, w.similarity
FROM recs r LEFT JOIN reasons w ON w.user_id = r.user_id AND w.item_id = r.item_id
LEFT JOIN businesses n ON n.business_id = r.item_id LEFT JOIN businesses m ON m.business_id = w.reason_id
