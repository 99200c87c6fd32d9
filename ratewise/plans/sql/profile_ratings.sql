SELECT count(*) AS rows, count(DISTINCT review_id) AS versions,
       count(DISTINCT user_id) AS users, count(DISTINCT business_id) AS items,
       count(*) FILTER (WHERE user_id IS NULL) AS null_user,
       count(*) FILTER (WHERE business_id IS NULL) AS null_item,
       count(*) FILTER (WHERE stars IS NULL) AS null_stars,
       count(*) FILTER (WHERE stars <= 0) AS nonpositive_stars
FROM reviews
