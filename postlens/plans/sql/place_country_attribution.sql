-- Ways of attributing posts to Brazil.
SELECT
  count(*) FILTER (WHERE country_code = 'BR')::BIGINT AS n_code,
  count(*) FILTER (WHERE place_full_name LIKE '%Brazil')::BIGINT AS n_place_en,
  count(*) FILTER (WHERE place_full_name LIKE '%Brasil')::BIGINT AS n_place_pt,
  count(*) FILTER (WHERE place_full_name LIKE '%Brazil' OR place_full_name LIKE '%Brasil')::BIGINT AS n_place_any,
  count(*) FILTER (WHERE country_code = 'BR' AND (place_full_name LIKE '%Brazil' OR place_full_name LIKE '%Brasil'))::BIGINT AS n_code_and_place,
  count(*) FILTER (WHERE (place_full_name LIKE '%Brazil' OR place_full_name LIKE '%Brasil')
                   AND (country_code IS NULL OR country_code <> 'BR'))::BIGINT AS n_place_no_code
FROM tweets
