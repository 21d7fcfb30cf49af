-- Rows, usable rows and authors: in all, per country, per language within it, per day within that.
WITH r AS (
  SELECT country_code, lang, CASE WHEN regexp_matches(split_part(created_at, 'T', 1), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN try_strptime(split_part(created_at, 'T', 1), '%Y-%m-%d')::DATE END AS day, text, user_id, coalesce(created_at LIKE '%-%-%T%:%:%Z' AND account_created_at LIKE '%-%-%T%:%:%Z', false) AS sound FROM tweets
)
SELECT CASE GROUPING(country_code, lang, day) WHEN 7 THEN 'all' WHEN 3 THEN 'country' WHEN 1 THEN 'lang' ELSE 'day' END AS level,
       country_code, lang, day, count(*)::BIGINT AS n_rows, count(text)::BIGINT AS n_text,
       count(*) FILTER (sound)::BIGINT AS n_well_formed, count(DISTINCT user_id) FILTER (sound)::BIGINT AS n_authors
FROM r GROUP BY ROLLUP (country_code, lang, day)
