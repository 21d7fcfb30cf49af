-- Top 15 text tags by number of distinct authors.
WITH tok AS (
  SELECT user_id, unnest(string_split(lower(translate(text, '.,"', '   ')), ' ')) AS hashtag
  FROM tweets
  WHERE text IS NOT NULL AND created_at LIKE '%-%-%T%:%:%Z' AND account_created_at LIKE '%-%-%T%:%:%Z'
)
SELECT hashtag, count(DISTINCT user_id)::BIGINT AS n_authors, count(*)::BIGINT AS n
FROM tok WHERE hashtag LIKE '#%'
GROUP BY hashtag ORDER BY n_authors DESC, n DESC, hashtag LIMIT 15
