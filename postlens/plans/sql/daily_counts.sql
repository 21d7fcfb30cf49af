-- Posts per country and 2020 post day for US, BR and MX.
WITH d AS (
  SELECT country_code, CASE WHEN regexp_matches(split_part(created_at, 'T', 1), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN try_strptime(split_part(created_at, 'T', 1), '%Y-%m-%d')::DATE END AS day FROM tweets
  WHERE created_at LIKE '2020-%' AND country_code IN ('US', 'BR', 'MX')
)
SELECT country_code, day, count(*)::BIGINT AS n FROM d WHERE day IS NOT NULL GROUP BY ALL
