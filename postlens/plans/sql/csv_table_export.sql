-- The post table itself: the export must read back unchanged.
SELECT * FROM tweets
