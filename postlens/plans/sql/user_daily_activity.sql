-- Posts per author and post day from well-formed rows.
WITH d AS (SELECT user_id, CASE WHEN regexp_matches(split_part(created_at, 'T', 1), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN try_strptime(split_part(created_at, 'T', 1), '%Y-%m-%d')::DATE END AS day FROM tweets WHERE created_at LIKE '%-%-%T%:%:%Z' AND account_created_at LIKE '%-%-%T%:%:%Z')
SELECT user_id, day, count(*)::BIGINT AS n_posts FROM d WHERE day IS NOT NULL GROUP BY ALL
