SELECT DISTINCT 'user' AS kind, user_id AS id, CAST(userIndex AS INTEGER) AS idx,
       userIndex IN (SELECT id FROM user_factors) AS has_factor FROM bundle_user_map
UNION ALL
SELECT DISTINCT 'item', business_id, CAST(itemIndex AS INTEGER), itemIndex IN (SELECT id FROM item_factors)
FROM bundle_item_map
