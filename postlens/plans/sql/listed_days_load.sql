-- Posts of the days of the 'full' list, once per listing.
SELECT t.* FROM tweets t
JOIN load_days l ON l.list_name = 'full' AND t.dump_date = TRY_CAST(l.day AS DATE)
