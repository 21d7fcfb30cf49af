-- The 100 most active authors.
WITH p AS (
  SELECT user_id, CASE WHEN regexp_matches(trim(followers_count), '^([+-]?[0-9]+)([.][0-9]*)?$') THEN TRY_CAST(regexp_extract(trim(followers_count), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) END AS f FROM tweets WHERE created_at LIKE '%-%-%T%:%:%Z' AND account_created_at LIKE '%-%-%T%:%:%Z'
), prof AS (
  SELECT user_id, min(f) AS min_followers, max(f) AS max_followers, count(*)::BIGINT AS n_posts,
         (max(f)::BIGINT - min(f)::BIGINT) AS growth
  FROM p GROUP BY user_id
)
SELECT * FROM prof ORDER BY n_posts DESC, user_id NULLS LAST LIMIT 100
