WITH t AS (
  SELECT CASE WHEN regexp_full_match(regexp_replace(userId, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(userId, '^\s+|\s+$', '', 'g') AS INTEGER) END AS userId, CASE WHEN regexp_full_match(regexp_replace(movieId, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+') THEN TRY_CAST(regexp_replace(movieId, '^\s+|\s+$', '', 'g') AS INTEGER) END AS movieId, CASE WHEN regexp_full_match(regexp_replace(rating, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN TRY_CAST(regexp_replace(rating, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS rating,
         CASE WHEN regexp_full_match(regexp_replace("timestamp", '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+(\.[0-9]*)?') THEN to_timestamp(CAST(regexp_replace("timestamp", '^\s+|\s+$', '', 'g') AS DOUBLE))
              WHEN regexp_full_match(regexp_replace("timestamp", '^\s+|\s+$', '', 'g'), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                   THEN timezone('UTC', try_strptime(regexp_replace("timestamp", '^\s+|\s+$', '', 'g'), '%Y-%m-%d %H:%M:%S')) END AS rated_at
  FROM movie_ratings_raw
),
v AS (SELECT * FROM t WHERE userId IS NOT NULL AND movieId IS NOT NULL AND rating > 0 AND rating <= 5 AND rated_at IS NOT NULL)
SELECT userId, movieId, arg_max(rating, (rated_at, rating)) AS rating, max(rated_at) AS rated_at, count(*) AS n
FROM v GROUP BY userId, movieId
