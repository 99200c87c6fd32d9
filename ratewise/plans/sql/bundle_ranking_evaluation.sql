WITH cur AS (
  SELECT * FROM reviews
  QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY loaded_at DESC) = 1
),
ratings AS (
  SELECT review_id, user_id, business_id AS item_id, CAST(stars AS DOUBLE) AS rating, review_date
  FROM cur WHERE user_id IS NOT NULL AND business_id IS NOT NULL AND stars IS NOT NULL
),
um AS (SELECT DISTINCT user_id, CAST(userIndex AS INTEGER) AS user_idx FROM bundle_user_map),
im AS (SELECT DISTINCT business_id AS item_id, CAST(itemIndex AS INTEGER) AS item_idx FROM bundle_item_map),
u AS (SELECT um.user_id, f.features AS uf FROM um JOIN user_factors f ON f.id = um.user_idx),
i AS (SELECT im.item_id, f.features AS vf FROM im JOIN item_factors f ON f.id = im.item_idx),
hist AS (SELECT DISTINCT user_id, item_id FROM ratings WHERE review_date < TIMESTAMPTZ '2022-01-01 00:00:00+00'),
truth AS (SELECT DISTINCT user_id, item_id FROM ratings WHERE review_date >= TIMESTAMPTZ '2022-01-01 00:00:00+00' AND rating >= 3.5),
scored AS (
  SELECT u.user_id, i.item_id, list_dot_product(CAST(u.uf AS DOUBLE[]), CAST(i.vf AS DOUBLE[])) AS score
  FROM u CROSS JOIN i ANTI JOIN hist h ON h.user_id = u.user_id AND h.item_id = i.item_id
),
recs AS (SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id DESC) AS INTEGER) AS rank, item_id, score FROM scored QUALIFY rank <= 10),
flag AS (
  SELECT r.user_id, r.rank, r.item_id, CASE WHEN t.user_id IS NULL THEN 0 ELSE 1 END AS hit
  FROM recs r LEFT JOIN truth t ON t.user_id = r.user_id AND t.item_id = r.item_id
),
cum AS (
  SELECT *, sum(hit) OVER (PARTITION BY user_id ORDER BY rank ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS c
  FROM flag
),
per_rec AS (
  SELECT user_id, CAST(count(*) AS INTEGER) AS n_recs, CAST(sum(hit) AS INTEGER) AS hits,
         sum(hit / log2(rank + 1)) AS dcg, sum(CASE WHEN hit = 1 THEN c / rank ELSE 0 END) AS apn
  FROM cum GROUP BY user_id
),
n_truth AS (SELECT user_id, CAST(count(*) AS INTEGER) AS n_truth FROM truth GROUP BY user_id),
idcg AS (SELECT r AS n, sum(1 / log2(r + 1)) OVER (ORDER BY r) AS v FROM range(1, 11) t(r)),
pu AS (
  SELECT p.user_id, p.hits, p.n_recs, t.n_truth,
         p.hits / least(10, p.n_recs) AS precision, p.hits / 10 AS precision_k,
         p.hits / t.n_truth AS recall, p.dcg / g.v AS ndcg, p.apn / least(t.n_truth, 10) AS ap
  FROM per_rec p JOIN n_truth t USING (user_id) JOIN idcg g ON g.n = least(t.n_truth, 10)
)
SELECT coalesce(avg(precision), 0.0) AS precision_at_k, coalesce(avg(recall), 0.0) AS recall_at_k,
       coalesce(avg(ndcg), 0.0) AS ndcg_at_k, coalesce(avg(ap), 0.0) AS map_at_k, count(*) AS users
FROM pu
