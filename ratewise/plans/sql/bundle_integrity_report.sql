SELECT 'user' AS kind, (SELECT count(*) FROM bundle_user_map) AS map_rows,
       (SELECT count(DISTINCT user_id) FROM bundle_user_map) AS map_ids,
       (SELECT count(*) FROM bundle_user_map) - (SELECT count(*) FROM (SELECT DISTINCT user_id, userIndex FROM bundle_user_map)) AS repeated_rows,
       (SELECT count(*) FROM (SELECT user_id FROM bundle_user_map GROUP BY user_id HAVING count(DISTINCT userIndex) > 1))
         + (SELECT count(*) FROM (SELECT userIndex FROM bundle_user_map GROUP BY userIndex HAVING count(DISTINCT user_id) > 1)) AS conflicts,
       (SELECT count(DISTINCT userIndex) FROM bundle_user_map WHERE userIndex NOT IN (SELECT id FROM user_factors)) AS no_factor,
       (SELECT count(*) FROM user_factors WHERE id NOT IN (SELECT userIndex FROM bundle_user_map)) AS orphan_factors,
       (SELECT count(*) FROM user_factors WHERE features IS NULL OR len(features) <> 16) AS bad_length
UNION ALL
SELECT 'item' AS kind, (SELECT count(*) FROM bundle_item_map) AS map_rows,
       (SELECT count(DISTINCT business_id) FROM bundle_item_map) AS map_ids,
       (SELECT count(*) FROM bundle_item_map) - (SELECT count(*) FROM (SELECT DISTINCT business_id, itemIndex FROM bundle_item_map)) AS repeated_rows,
       (SELECT count(*) FROM (SELECT business_id FROM bundle_item_map GROUP BY business_id HAVING count(DISTINCT itemIndex) > 1))
         + (SELECT count(*) FROM (SELECT itemIndex FROM bundle_item_map GROUP BY itemIndex HAVING count(DISTINCT business_id) > 1)) AS conflicts,
       (SELECT count(DISTINCT itemIndex) FROM bundle_item_map WHERE itemIndex NOT IN (SELECT id FROM item_factors)) AS no_factor,
       (SELECT count(*) FROM item_factors WHERE id NOT IN (SELECT itemIndex FROM bundle_item_map)) AS orphan_factors,
       (SELECT count(*) FROM item_factors WHERE features IS NULL OR len(features) <> 16) AS bad_length
