WITH cur AS (
  SELECT * FROM reviews
  QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY loaded_at DESC) = 1
),
ratings AS (
  SELECT review_id, user_id, business_id AS item_id, CAST(stars AS DOUBLE) AS rating, review_date
  FROM cur WHERE user_id IS NOT NULL AND business_id IS NOT NULL AND stars IS NOT NULL
),
uc AS (SELECT user_id AS id, count(*) AS n FROM ratings GROUP BY user_id),
ic AS (SELECT item_id AS id, count(*) AS n FROM ratings GROUP BY item_id)
SELECT 'user' AS kind, id, CAST(row_number() OVER (ORDER BY n DESC, id ASC) - 1 AS INTEGER) AS idx, n FROM uc
UNION ALL
SELECT 'item' AS kind, id, CAST(row_number() OVER (ORDER BY n DESC, id ASC) - 1 AS INTEGER) AS idx, n FROM ic
