-- Top 15 normalised whole-row tags of each 2020 post day.
WITH d AS (
  SELECT concat_ws(' ', status_id, user_id, created_at, screen_name, text, source, reply_to_status_id, is_retweet, favourites_count, retweet_count, country_code, place_full_name, place_type, followers_count, friends_count, account_created_at, verified, lang) AS r,
    CASE WHEN regexp_matches(split_part(created_at, 'T', 1), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
         THEN try_strptime(split_part(created_at, 'T', 1), '%Y-%m-%d')::DATE END AS day
  FROM tweets WHERE created_at LIKE '2020-%'
), tok AS (
  SELECT day, unnest(string_split(lower(translate(r, '.,"', '   ')), ' ')) AS hashtag FROM d WHERE day IS NOT NULL
), counts AS (
  SELECT day, hashtag, count(*)::BIGINT AS n FROM tok WHERE hashtag LIKE '#%' GROUP BY ALL
)
SELECT day, rank::INTEGER AS rank, hashtag, n FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY n DESC, hashtag) AS rank FROM counts
) WHERE rank <= 15
