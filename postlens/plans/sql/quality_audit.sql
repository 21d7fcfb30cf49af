-- One row of quality counts over all rows.
SELECT
  count(*)::BIGINT AS n_rows,
  count(*) FILTER (WHERE text IS NOT NULL)::BIGINT AS n_text,
  count(*) FILTER (WHERE created_at LIKE '2020-%')::BIGINT AS n_year,
  count(*) FILTER (WHERE created_at LIKE '2020-%' AND country_code = 'US')::BIGINT AS n_year_us,
  count(*) FILTER (WHERE created_at LIKE '%-%-%T%:%:%Z' AND account_created_at LIKE '%-%-%T%:%:%Z')::BIGINT AS n_well_formed,
  count(*) FILTER (WHERE country_code = 'BR')::BIGINT AS n_br,
  count(*) FILTER (WHERE country_code = 'BR' AND created_at IS NOT NULL AND NOT created_at LIKE '2020-%')::BIGINT AS n_br_bad_year,
  count(*) FILTER (WHERE place_full_name LIKE '%Brazil')::BIGINT AS n_place_brazil,
  count(*) FILTER (WHERE place_type = 'country')::BIGINT AS n_place_country,
  count(*) FILTER (WHERE lang = 'pt')::BIGINT AS n_lang_pt,
  count(*) FILTER (WHERE (CASE WHEN regexp_matches(trim(country_code), '^([+-]?[0-9]+)([.][0-9]*)?$') THEN TRY_CAST(regexp_extract(trim(country_code), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) END) = 55)::BIGINT AS n_code_55,
  count(*) FILTER (WHERE user_id LIKE 'Twitter%')::BIGINT AS n_shift_user,
  count(*) FILTER (WHERE source LIKE 'Twitter%' AND created_at IS NOT NULL AND NOT created_at LIKE '20%')::BIGINT AS n_shift_source,
  count(*) FILTER (WHERE is_retweet LIKE 'Twitter%' AND created_at IS NOT NULL AND NOT created_at LIKE '2020-%')::BIGINT AS n_shift_retweet
FROM tweets
