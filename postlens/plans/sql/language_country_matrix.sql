-- Posts per (lang, country_code).
SELECT lang, country_code, count(*)::BIGINT AS n FROM tweets GROUP BY ALL
