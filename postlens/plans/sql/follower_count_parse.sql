-- Each distinct followers_count text, its lenient parse and its frequency.
SELECT followers_count, CASE WHEN regexp_matches(trim(followers_count), '^([+-]?[0-9]+)([.][0-9]*)?$') THEN TRY_CAST(regexp_extract(trim(followers_count), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) END AS followers_int, count(*)::BIGINT AS n
FROM tweets GROUP BY followers_count
