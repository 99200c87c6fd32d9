WITH cur AS (
  SELECT * FROM reviews
  QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY loaded_at DESC) = 1
),
ratings AS (
  SELECT review_id, user_id, business_id AS item_id, CAST(stars AS DOUBLE) AS rating, review_date
  FROM cur WHERE user_id IS NOT NULL AND business_id IS NOT NULL AND stars IS NOT NULL
),
train AS (SELECT * FROM ratings WHERE review_date < TIMESTAMPTZ '2022-01-01 00:00:00+00'),
test AS (SELECT * FROM ratings WHERE review_date >= TIMESTAMPTZ '2022-01-01 00:00:00+00'),
tu AS (SELECT DISTINCT user_id FROM train),
ti AS (SELECT DISTINCT item_id FROM train),
flag AS (
  SELECT t.user_id, t.item_id, tu.user_id IS NULL AS cu, ti.item_id IS NULL AS ci
  FROM test t LEFT JOIN tu ON tu.user_id = t.user_id LEFT JOIN ti ON ti.item_id = t.item_id
)
SELECT count(*) AS test_rows, count(DISTINCT user_id) AS test_users, count(DISTINCT item_id) AS test_items,
       count(DISTINCT CASE WHEN cu THEN user_id END) AS cold_users,
       count(DISTINCT CASE WHEN ci THEN item_id END) AS cold_items,
       count(*) FILTER (WHERE cu OR ci) AS cold_rows
FROM flag
