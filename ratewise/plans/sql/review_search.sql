WITH texts AS (
  SELECT review_id, business_id, coalesce(text_norm, '') AS text_norm FROM reviews
  QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY loaded_at DESC) = 1),
toks AS (
  SELECT review_id, business_id, list_filter(regexp_split_to_array(lower(text_norm), '[^A-Za-z0-9_]+'),
                                             lambda t: length(t) >= 2) AS tokens FROM texts),
totals AS (SELECT count(*) AS n, avg(len(tokens)) AS mean_length FROM toks),
words AS (
  SELECT review_id, business_id, length, term, count(*) AS tf
  FROM (SELECT review_id, business_id, len(tokens) AS length, unnest(tokens) AS term FROM toks) GROUP BY ALL),
frequency AS (SELECT term, count(*) AS df FROM words GROUP BY term),
asked AS (
  SELECT DISTINCT phrase, unnest(list_filter(regexp_split_to_array(lower(phrase), '[^A-Za-z0-9_]+'),
                                             lambda t: length(t) >= 2)) AS term
  FROM (VALUES ('thin crispy pizza'), ('spicy ramen broth'), ('Crème brûlée'), ('rude staff slow service')) p(phrase)),
scored AS (
  SELECT phrase, review_id, business_id,
         round(sum(ln(1 + (n - df + 0.5) / (df + 0.5)) * tf * 2.2
                   / (tf + 1.2 * (0.25 + 0.75 * length / mean_length))), 6) AS score
  FROM asked JOIN words USING (term) JOIN frequency USING (term) CROSS JOIN totals
  GROUP BY phrase, review_id, business_id)
SELECT phrase, CAST(row_number() OVER (PARTITION BY phrase ORDER BY score DESC, review_id DESC) AS INTEGER) AS rank,
       review_id, business_id, score
FROM scored QUALIFY rank <= 10
