-- Rows per dump day and lag between post day and dump day.
WITH d AS (SELECT dump_date, CASE WHEN regexp_matches(split_part(created_at, 'T', 1), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$') THEN try_strptime(split_part(created_at, 'T', 1), '%Y-%m-%d')::DATE END AS day FROM tweets)
SELECT dump_date, (dump_date - day)::INTEGER AS lag_days, count(*)::BIGINT AS n
FROM d WHERE day IS NOT NULL GROUP BY ALL
