-- First five rows with a client name in user_id, ordered by every column.
SELECT * FROM tweets WHERE user_id LIKE 'Twitter%'
ORDER BY status_id NULLS LAST, user_id NULLS LAST, created_at NULLS LAST, screen_name NULLS LAST,
  text NULLS LAST, source NULLS LAST, reply_to_status_id NULLS LAST, is_retweet NULLS LAST,
  favourites_count NULLS LAST, retweet_count NULLS LAST, country_code NULLS LAST,
  place_full_name NULLS LAST, place_type NULLS LAST, followers_count NULLS LAST,
  friends_count NULLS LAST, account_created_at NULLS LAST, verified NULLS LAST, lang NULLS LAST,
  dump_date NULLS LAST
LIMIT 5
