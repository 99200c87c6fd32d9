WITH pool AS (SELECT DISTINCT user_id FROM bundle_user_map WHERE user_id IS NOT NULL),
chosen AS (SELECT user_id FROM pool ORDER BY substr(md5(user_id || ':42'), 1, 13), user_id LIMIT 100)
SELECT user_id FROM chosen ORDER BY user_id
