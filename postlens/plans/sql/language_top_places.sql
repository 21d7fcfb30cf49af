-- Five places with most Portuguese posts.
SELECT place_full_name, count(*)::BIGINT AS n FROM tweets WHERE lang = 'pt'
GROUP BY place_full_name ORDER BY n DESC, place_full_name NULLS LAST LIMIT 5
