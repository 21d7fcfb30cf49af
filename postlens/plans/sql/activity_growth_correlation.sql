-- Correlation of posts and follower range over all authors, by value and by mean rank.
WITH p AS (
  SELECT user_id, CASE WHEN regexp_matches(trim(followers_count), '^([+-]?[0-9]+)([.][0-9]*)?$') THEN TRY_CAST(regexp_extract(trim(followers_count), '^([+-]?[0-9]+)([.][0-9]*)?$', 1) AS INTEGER) END AS f FROM tweets WHERE created_at LIKE '%-%-%T%:%:%Z' AND account_created_at LIKE '%-%-%T%:%:%Z' AND user_id IS NOT NULL
), u AS (
  SELECT count(*) AS x, max(f)::BIGINT - min(f)::BIGINT AS y FROM p GROUP BY user_id HAVING min(f) IS NOT NULL
), r AS (
  SELECT x, y, rank() OVER (ORDER BY x) + (count(*) OVER (PARTITION BY x) - 1) / 2.0 AS rx,
         rank() OVER (ORDER BY y) + (count(*) OVER (PARTITION BY y) - 1) / 2.0 AS ry
  FROM u
), v AS (SELECT count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 AS varies FROM u)
SELECT count(*)::BIGINT AS n_authors, CASE WHEN any_value(varies) THEN corr(x, y) END AS pearson,
       CASE WHEN any_value(varies) THEN corr(rx, ry) END AS spearman
FROM r, v
