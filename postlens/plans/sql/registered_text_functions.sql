-- Normalised text and post day of every row.
SELECT status_id, lower(translate(text, '.,"', '   ')) AS norm_text,
  CASE WHEN regexp_matches(split_part(created_at, 'T', 1), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
       THEN try_strptime(split_part(created_at, 'T', 1), '%Y-%m-%d')::DATE END AS day
FROM tweets
