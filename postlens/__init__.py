"""postlens: Spark-native analytics over daily dumps of geotagged social posts.

The package is a set of DataFrame-to-DataFrame operators (``postlens.operators``),
column expressions (``postlens.functions``), readers and writers
(``postlens.sources``), ready-made batch jobs (``postlens.plans``) and
Structured Streaming jobs (``postlens.streaming``).  Everything runs as Spark
SQL plans; no operator collects data to the driver.
"""

from postlens.schema import POST_COLUMNS, TWEET_COLUMNS

__all__ = ["POST_COLUMNS", "TWEET_COLUMNS"]
