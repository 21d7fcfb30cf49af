-- Posts holding both tags, per pair of distinct normalised text tags.
WITH posts AS (
  SELECT row_number() OVER () AS rid, text FROM tweets WHERE text IS NOT NULL
), tags AS (
  SELECT DISTINCT rid, hashtag FROM (
    SELECT rid, unnest(string_split(lower(translate(text, '.,"', '   ')), ' ')) AS hashtag FROM posts
  ) WHERE hashtag LIKE '#%'
)
SELECT a.hashtag AS tag_a, b.hashtag AS tag_b, count(*)::BIGINT AS n
FROM tags a JOIN tags b ON a.rid = b.rid AND a.hashtag < b.hashtag
GROUP BY ALL
