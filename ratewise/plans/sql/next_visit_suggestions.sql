WITH current AS (
  SELECT review_id, arg_max({'u': user_id, 'b': business_id, 's': stars, 'd': review_date}, loaded_at) AS v
  FROM reviews GROUP BY review_id),
visits AS (
  SELECT v.u AS user_id, v.b AS item_id, min({'d': v.d, 'r': review_id}) AS first_at FROM current
  WHERE v.u IS NOT NULL AND v.b IS NOT NULL AND v.s IS NOT NULL AND NOT isnan(v.s)
  GROUP BY v.u, v.b),
route AS (
  SELECT user_id, item_id, lead(item_id) OVER (PARTITION BY user_id ORDER BY first_at) AS next_id FROM visits),
steps AS (SELECT item_id AS last_id, next_id AS item_id, count(*) AS n FROM route WHERE next_id IS NOT NULL GROUP BY ALL),
ends AS (SELECT item_id, sum(n) / (SELECT sum(n) FROM steps) AS p FROM steps GROUP BY item_id),
leaving AS (SELECT last_id, sum(n) AS n FROM steps GROUP BY last_id),
chances AS (
  SELECT r.user_id, r.item_id AS last_id, e.item_id,
         (coalesce(s.n, 0) + 10 * e.p) / (coalesce(l.n, 0) + 10) AS chance
  FROM route r CROSS JOIN ends e
  LEFT JOIN steps s ON s.last_id = r.item_id AND s.item_id = e.item_id
  LEFT JOIN leaving l ON l.last_id = r.item_id
  WHERE r.next_id IS NULL
    AND NOT EXISTS (SELECT 1 FROM visits v WHERE v.user_id = r.user_id AND v.item_id = e.item_id))
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY chance DESC, item_id DESC) AS rank,
       last_id, item_id, chance
FROM chances
QUALIFY rank <= 10
