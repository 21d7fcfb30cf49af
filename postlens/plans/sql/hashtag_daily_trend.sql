-- Five-day trailing mean of daily use of the 15 top global tags.
WITH all_tok AS (
  SELECT created_at, unnest(string_split(lower(translate(concat_ws(' ', status_id, user_id, created_at, screen_name, text, source, reply_to_status_id, is_retweet, favourites_count, retweet_count, country_code, place_full_name, place_type, followers_count, friends_count, account_created_at, verified, lang), '.,"', '   ')), ' ')) AS hashtag FROM tweets
), top AS (
  SELECT hashtag FROM all_tok WHERE hashtag LIKE '#%'
  GROUP BY hashtag ORDER BY count(*) DESC, hashtag LIMIT 15
), dated AS (
  SELECT hashtag, CASE WHEN regexp_matches(split_part(created_at, 'T', 1), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
                       THEN try_strptime(split_part(created_at, 'T', 1), '%Y-%m-%d')::DATE END AS day
  FROM all_tok WHERE created_at LIKE '2020-%' AND hashtag IN (SELECT hashtag FROM top)
), daily AS (
  SELECT hashtag, day, count(*) AS c FROM dated WHERE day IS NOT NULL GROUP BY ALL
)
SELECT hashtag, (day + k::INTEGER) AS day, avg(c)::DOUBLE AS moving_avg
FROM daily, range(5) r(k) GROUP BY ALL
