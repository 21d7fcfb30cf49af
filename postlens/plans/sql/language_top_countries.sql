-- Five country codes with most Portuguese posts.
SELECT country_code, count(*)::BIGINT AS n FROM tweets WHERE lang = 'pt'
GROUP BY country_code ORDER BY n DESC, country_code NULLS LAST LIMIT 5
