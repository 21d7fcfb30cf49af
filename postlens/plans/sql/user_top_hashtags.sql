-- Three favourite text tags of each of the 100 most active authors.
WITH wf AS (
  SELECT * FROM tweets WHERE created_at LIKE '%-%-%T%:%:%Z' AND account_created_at LIKE '%-%-%T%:%:%Z'
), top AS (
  SELECT user_id FROM wf GROUP BY user_id ORDER BY count(*) DESC, user_id NULLS LAST LIMIT 100
), tok AS (
  SELECT user_id, unnest(string_split(lower(translate(text, '.,"', '   ')), ' ')) AS hashtag
  FROM wf WHERE EXISTS (SELECT 1 FROM top WHERE top.user_id IS NOT DISTINCT FROM wf.user_id) AND text IS NOT NULL
), counts AS (
  SELECT user_id, hashtag, count(*)::BIGINT AS n FROM tok WHERE hashtag LIKE '#%' GROUP BY ALL
)
SELECT user_id, rank::INTEGER AS rank, hashtag, n FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY n DESC, hashtag) AS rank FROM counts
) WHERE rank <= 3
