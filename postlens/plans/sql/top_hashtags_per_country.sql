-- Top 15 normalised text tags per country code.
WITH tok AS (
  SELECT country_code, unnest(string_split(lower(translate(text, '.,"', '   ')), ' ')) AS hashtag
  FROM tweets WHERE country_code IS NOT NULL AND text IS NOT NULL
), counts AS (
  SELECT country_code, hashtag, count(*)::BIGINT AS n FROM tok WHERE hashtag LIKE '#%' GROUP BY ALL
)
SELECT country_code, rank::INTEGER AS rank, hashtag, n FROM (
  SELECT *, row_number() OVER (PARTITION BY country_code ORDER BY n DESC, hashtag) AS rank FROM counts
) WHERE rank <= 15
