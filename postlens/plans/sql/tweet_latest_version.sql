-- One row per post id: latest dump, then largest favourites, then greatest row.
WITH c AS (
  SELECT *, CASE WHEN regexp_matches(favourites_count, '^[+-]?[0-9]+$')
                 THEN TRY_CAST(favourites_count AS DECIMAL(38,0)) END AS fav
  FROM tweets
  WHERE regexp_matches(status_id, '^[0-9]{1,19}$')
    AND created_at LIKE '%-%-%T%:%:%Z' AND account_created_at LIKE '%-%-%T%:%:%Z'
), r AS (
  SELECT *, row_number() OVER (PARTITION BY status_id ORDER BY dump_date DESC, fav DESC NULLS LAST,
    user_id DESC NULLS LAST, created_at DESC NULLS LAST, screen_name DESC NULLS LAST, text DESC NULLS LAST,
    source DESC NULLS LAST, reply_to_status_id DESC NULLS LAST, is_retweet DESC NULLS LAST,
    favourites_count DESC NULLS LAST, retweet_count DESC NULLS LAST, country_code DESC NULLS LAST,
    place_full_name DESC NULLS LAST, place_type DESC NULLS LAST, followers_count DESC NULLS LAST,
    friends_count DESC NULLS LAST, account_created_at DESC NULLS LAST, verified DESC NULLS LAST,
    lang DESC NULLS LAST) AS rn
  FROM c
)
SELECT status_id, user_id, created_at, screen_name, text, source, reply_to_status_id, is_retweet,
  favourites_count, retweet_count, country_code, place_full_name, place_type, followers_count,
  friends_count, account_created_at, verified, lang, dump_date
FROM r WHERE rn = 1
