-- Authors in both top-100 lists.
WITH p AS (
  SELECT user_id, CASE WHEN regexp_matches(trim(followers_count), '^([+-]?[0-9]+)([.][0-9]*)?$') THEN TRY_CAST(regexp_extract(trim(followers_count), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) END AS f FROM tweets WHERE created_at LIKE '%-%-%T%:%:%Z' AND account_created_at LIKE '%-%-%T%:%:%Z'
), prof AS (
  SELECT user_id, count(*)::BIGINT AS n_posts, (max(f)::BIGINT - min(f)::BIGINT) AS growth
  FROM p GROUP BY user_id
), a AS (
  SELECT user_id FROM prof ORDER BY n_posts DESC, user_id NULLS LAST LIMIT 100
), g AS (
  SELECT user_id FROM prof ORDER BY growth DESC NULLS LAST, user_id NULLS LAST LIMIT 100
)
SELECT a.user_id FROM a JOIN g ON a.user_id = g.user_id
