-- Distinct rows over all columns.
SELECT DISTINCT * FROM tweets
