WITH texts AS (
  SELECT review_id, business_id, coalesce(text_norm, '') AS text_norm FROM reviews
  QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY loaded_at DESC) = 1),
sizes AS (SELECT business_id, count(*) AS n FROM texts WHERE business_id IS NOT NULL GROUP BY business_id),
words AS (
  SELECT DISTINCT review_id, business_id, unnest(list_filter(
    regexp_split_to_array(lower(text_norm), '[^A-Za-z0-9_]+'), lambda t: length(t) >= 2)) AS term
  FROM texts WHERE business_id IS NOT NULL),
mentions AS (SELECT business_id, term, count(*) AS d FROM words GROUP BY business_id, term),
everywhere AS (SELECT term, sum(d) AS all_d FROM mentions GROUP BY term),
scored AS (
  SELECT business_id, term, d, round(d * ln(d * (SELECT sum(n) FROM sizes) / (n * all_d)), 6) AS score
  FROM mentions JOIN sizes USING (business_id) JOIN everywhere USING (term) WHERE d >= 2)
SELECT business_id, CAST(row_number() OVER (PARTITION BY business_id ORDER BY score DESC, term) AS INTEGER) AS rank,
       term, d AS mentions, score
FROM scored WHERE score > 0 QUALIFY rank <= 10
