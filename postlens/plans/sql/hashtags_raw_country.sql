-- Top 15 raw text tags of BR posts.
WITH tokens AS (
  SELECT unnest(string_split(text, ' ')) AS hashtag
  FROM tweets WHERE country_code = 'BR' AND text IS NOT NULL
)
SELECT hashtag, count(*)::BIGINT AS n
FROM tokens WHERE hashtag LIKE '#%'
GROUP BY hashtag ORDER BY n DESC, hashtag LIMIT 15
