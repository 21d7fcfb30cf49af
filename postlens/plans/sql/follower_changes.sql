-- Followers at each time of posting and at the last earlier time they were known.
WITH p AS (
  SELECT user_id, created_at, max(CASE WHEN regexp_matches(trim(followers_count), '^([+-]?[0-9]+)([.][0-9]*)?$') THEN TRY_CAST(regexp_extract(trim(followers_count), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) END) AS followers FROM tweets
  WHERE regexp_matches(created_at, '^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$')
    AND try_strptime(created_at, '%Y-%m-%dT%H:%M:%SZ') IS NOT NULL
    AND account_created_at LIKE '%-%-%T%:%:%Z' AND user_id IS NOT NULL
  GROUP BY ALL
), l AS (
  SELECT *, last_value(followers IGNORE NULLS) OVER (PARTITION BY user_id ORDER BY created_at
    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous FROM p
)
SELECT user_id, created_at, followers, previous, followers::BIGINT - previous::BIGINT AS change FROM l
