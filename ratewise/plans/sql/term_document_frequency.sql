WITH texts AS (
  SELECT review_id, coalesce(text_norm, '') AS text_norm FROM reviews
  QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY loaded_at DESC) = 1
),
toks AS (
  SELECT review_id, list_filter(regexp_split_to_array(lower(text_norm), '[^A-Za-z0-9_]+'), lambda t: length(t) >= 2) AS tokens
  FROM texts
),
per_doc AS (SELECT review_id, term, count(*) AS n FROM (SELECT review_id, unnest(tokens) AS term FROM toks) GROUP BY review_id, term)
SELECT term, count(*) AS df, sum(n) AS tf FROM per_doc GROUP BY term HAVING count(*) >= 2
