-- Top 15 normalised mentions in post text.
WITH tokens AS (
  SELECT unnest(string_split(lower(translate(text, '.,"', '   ')), ' ')) AS mention
  FROM tweets WHERE text IS NOT NULL
)
SELECT mention, count(*)::BIGINT AS n
FROM tokens WHERE mention LIKE '@%'
GROUP BY mention ORDER BY n DESC, mention LIMIT 15
