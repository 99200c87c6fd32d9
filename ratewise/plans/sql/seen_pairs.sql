SELECT user_id, business_id, count(*) AS n_rows FROM reviews
WHERE user_id IS NOT NULL AND business_id IS NOT NULL GROUP BY user_id, business_id
