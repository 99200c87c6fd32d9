WITH cohort AS (
  SELECT DISTINCT regexp_replace(user_id, '^\s+|\s+$', '', 'g') AS user_id FROM user_cohort
  WHERE user_id IS NOT NULL AND regexp_replace(user_id, '^\s+|\s+$', '', 'g') <> ''
),
pool AS (SELECT DISTINCT user_id FROM bundle_user_map)
SELECT coalesce(c.user_id, p.user_id) AS user_id, c.user_id IS NOT NULL AS in_cohort, p.user_id IS NOT NULL AS in_pool
FROM cohort c FULL OUTER JOIN pool p ON p.user_id = c.user_id
