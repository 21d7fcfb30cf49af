-- Share of well-formed posts per client application.
WITH w AS (SELECT source FROM tweets WHERE created_at LIKE '%-%-%T%:%:%Z' AND account_created_at LIKE '%-%-%T%:%:%Z')
SELECT source, count(*)::BIGINT AS n, count(*)::DOUBLE / (SELECT count(*) FROM w) AS share
FROM w GROUP BY source
