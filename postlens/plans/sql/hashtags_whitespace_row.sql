-- Top 15 whole-row tags, lower-cased, split on any whitespace.
WITH tokens AS (
  SELECT unnest(regexp_split_to_array(lower(concat_ws(' ', status_id, user_id, created_at, screen_name, text, source, reply_to_status_id, is_retweet, favourites_count, retweet_count, country_code, place_full_name, place_type, followers_count, friends_count, account_created_at, verified, lang)), '[ \t\n\r\v\f]')) AS hashtag FROM tweets
)
SELECT hashtag, count(*)::BIGINT AS n
FROM tokens WHERE hashtag LIKE '#%'
GROUP BY hashtag ORDER BY n DESC, hashtag LIMIT 15
