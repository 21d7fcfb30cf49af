-- Top 15 tags of each of the seven tokenisations.
WITH tok AS (
  SELECT 'global' AS variant, unnest(string_split(lower(translate(concat_ws(' ', status_id, user_id, created_at, screen_name, text, source, reply_to_status_id, is_retweet, favourites_count, retweet_count, country_code, place_full_name, place_type, followers_count, friends_count, account_created_at, verified, lang), '.,"', '   ')), ' ')) AS hashtag FROM tweets
  UNION ALL SELECT 'country', unnest(string_split(lower(translate(text, '.,"', '   ')), ' ')) FROM tweets WHERE country_code = 'BR' AND text IS NOT NULL
  UNION ALL SELECT 'raw_text', unnest(string_split(text, ' ')) FROM tweets WHERE text IS NOT NULL
  UNION ALL SELECT 'raw_row', unnest(string_split(concat_ws(' ', status_id, user_id, created_at, screen_name, text, source, reply_to_status_id, is_retweet, favourites_count, retweet_count, country_code, place_full_name, place_type, followers_count, friends_count, account_created_at, verified, lang), ' ')) FROM tweets
  UNION ALL SELECT 'cased_row', unnest(string_split(translate(concat_ws(' ', status_id, user_id, created_at, screen_name, text, source, reply_to_status_id, is_retweet, favourites_count, retweet_count, country_code, place_full_name, place_type, followers_count, friends_count, account_created_at, verified, lang), '.,"', '   '), ' ')) FROM tweets
  UNION ALL SELECT 'raw_country', unnest(string_split(text, ' ')) FROM tweets WHERE country_code = 'BR' AND text IS NOT NULL
  UNION ALL SELECT 'whitespace_row', unnest(regexp_split_to_array(lower(concat_ws(' ', status_id, user_id, created_at, screen_name, text, source, reply_to_status_id, is_retweet, favourites_count, retweet_count, country_code, place_full_name, place_type, followers_count, friends_count, account_created_at, verified, lang)), '[ \t\n\r\v\f]')) FROM tweets
), counts AS (
  SELECT variant, hashtag, count(*)::BIGINT AS n FROM tok WHERE hashtag LIKE '#%' GROUP BY ALL
)
SELECT variant, rank::INTEGER AS rank, hashtag, n FROM (
  SELECT *, row_number() OVER (PARTITION BY variant ORDER BY n DESC, hashtag) AS rank FROM counts
) WHERE rank <= 15
