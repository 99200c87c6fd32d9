WITH texts AS (
  SELECT review_id, coalesce(text_norm, '') AS text_norm FROM reviews
  QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY loaded_at DESC) = 1
),
toks AS (
  SELECT review_id, list_filter(regexp_split_to_array(lower(text_norm), '[^A-Za-z0-9_]+'), lambda t: length(t) >= 2) AS tokens
  FROM texts
)
SELECT review_id, tokens FROM toks
