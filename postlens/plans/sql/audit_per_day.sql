-- Quality counts per dump day.
SELECT dump_date,
  count(*)::BIGINT AS n_rows,
  count(*) FILTER (WHERE text IS NOT NULL)::BIGINT AS n_text,
  count(*) FILTER (WHERE created_at LIKE '2020-%')::BIGINT AS n_year,
  count(*) FILTER (WHERE created_at LIKE '%-%-%T%:%:%Z' AND account_created_at LIKE '%-%-%T%:%:%Z')::BIGINT AS n_well_formed,
  count(*) FILTER (WHERE user_id LIKE 'Twitter%')::BIGINT AS n_shift_user,
  count(*) FILTER (WHERE (CASE WHEN regexp_matches(trim(followers_count), '^([+-]?[0-9]+)([.][0-9]*)?$') THEN TRY_CAST(regexp_extract(trim(followers_count), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) END) IS NULL)::BIGINT AS n_bad_followers
FROM tweets GROUP BY dump_date
