"""DataFrame-to-DataFrame operators: hashtags, trends, users, quality, tables,
merges, joins, topic models and sketches."""
