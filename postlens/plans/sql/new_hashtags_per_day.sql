-- First and last 2020 post day and total use of every normalised text tag.
WITH rows AS (
  SELECT text, CASE WHEN regexp_matches(split_part(created_at, 'T', 1), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                    THEN try_strptime(split_part(created_at, 'T', 1), '%Y-%m-%d')::DATE END AS day
  FROM tweets WHERE text IS NOT NULL AND created_at LIKE '2020-%'
), tok AS (
  SELECT day, unnest(string_split(lower(translate(text, '.,"', '   ')), ' ')) AS hashtag FROM rows WHERE day IS NOT NULL
)
SELECT hashtag, min(day) AS first_day, max(day) AS last_day, count(*)::BIGINT AS n
FROM tok WHERE hashtag LIKE '#%' GROUP BY hashtag
