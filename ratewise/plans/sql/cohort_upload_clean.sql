WITH cohort AS (
  SELECT DISTINCT regexp_replace(user_id, '^\s+|\s+$', '', 'g') AS user_id FROM user_cohort
  WHERE user_id IS NOT NULL AND regexp_replace(user_id, '^\s+|\s+$', '', 'g') <> ''
)
SELECT c.user_id, c.user_id IN (SELECT user_id FROM bundle_user_map) AS known FROM cohort c
