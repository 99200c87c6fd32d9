WITH r AS (
  SELECT userId, movieId, rating, "timestamp", CASE WHEN regexp_full_match(regexp_replace(userId, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(userId, '^\s+|\s+$', '', 'g') AS INTEGER) END AS u, CASE WHEN regexp_full_match(regexp_replace(movieId, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(movieId, '^\s+|\s+$', '', 'g') AS INTEGER) END AS m, CASE WHEN regexp_full_match(regexp_replace(rating, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(regexp_replace(rating, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS x
  FROM movie_ratings_raw
)
SELECT userId, movieId, rating, "timestamp",
       CASE WHEN userId = 'userId' THEN 'header' WHEN u IS NULL THEN 'bad_user' WHEN m IS NULL THEN 'bad_item'
            WHEN x IS NULL THEN 'bad_rating' WHEN x <= 0 THEN 'nonpositive_rating' WHEN x > 5 THEN 'out_of_range' END AS reason
FROM r
WHERE userId = 'userId' OR u IS NULL OR m IS NULL OR x IS NULL OR x <= 0 OR x > 5
