WITH b AS (SELECT business_id FROM reviews WHERE business_id IS NOT NULL)
SELECT business_id, count(*) AS est_cnt FROM b GROUP BY business_id
HAVING count(*) >= 0.01 * (SELECT count(*) FROM b)
