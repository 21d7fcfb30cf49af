-- Frequency of every value of the categorical post columns.
SELECT 'source' AS column_name, source AS value, count(*)::BIGINT AS n FROM tweets GROUP BY ALL
UNION ALL SELECT 'is_retweet', is_retweet, count(*)::BIGINT FROM tweets GROUP BY ALL
UNION ALL SELECT 'country_code', country_code, count(*)::BIGINT FROM tweets GROUP BY ALL
UNION ALL SELECT 'place_type', place_type, count(*)::BIGINT FROM tweets GROUP BY ALL
UNION ALL SELECT 'verified', verified, count(*)::BIGINT FROM tweets GROUP BY ALL
UNION ALL SELECT 'lang', lang, count(*)::BIGINT FROM tweets GROUP BY ALL
