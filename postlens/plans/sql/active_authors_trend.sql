-- Different authors per country in the five days up to each date.
WITH d AS (
  SELECT country_code, user_id, CASE WHEN regexp_matches(split_part(created_at, 'T', 1), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN try_strptime(split_part(created_at, 'T', 1), '%Y-%m-%d')::DATE END AS day FROM tweets
  WHERE created_at LIKE '2020-%' AND country_code IN ('US', 'BR', 'MX') AND user_id IS NOT NULL
)
SELECT country_code, (day + k::INTEGER) AS day, count(DISTINCT user_id)::BIGINT AS n_authors
FROM d, range(5) r(k) WHERE day IS NOT NULL GROUP BY ALL
