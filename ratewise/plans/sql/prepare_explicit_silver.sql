WITH bronze AS (
  SELECT CASE WHEN regexp_full_match(regexp_replace(userId, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(userId, '^\s+|\s+$', '', 'g') AS INTEGER) END AS userId, CASE WHEN regexp_full_match(regexp_replace(movieId, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(movieId, '^\s+|\s+$', '', 'g') AS INTEGER) END AS movieId, CASE WHEN regexp_full_match(regexp_replace(rating, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(regexp_replace(rating, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS rating
  FROM movie_ratings_raw
),
active AS (SELECT userId FROM bronze WHERE userId IS NOT NULL GROUP BY userId HAVING count(*) >= 3),
silver AS (
  SELECT CAST(b.userId AS VARCHAR) AS user_id, CAST(b.movieId AS VARCHAR) AS item_id, b.rating
  FROM bronze b SEMI JOIN active a ON a.userId = b.userId
  WHERE b.rating IS NOT NULL AND NOT isnan(b.rating) AND b.rating > 0
)
SELECT user_id, item_id, rating FROM silver
