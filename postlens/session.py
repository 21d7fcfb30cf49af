"""Session helpers: building a session and finding shared working folders.

Jobs that write intermediate or final tables put them under the session's
checkpoint folder (``spark.checkpoint.dir``), which on a cluster must be a
shared file system such as HDFS or an object store.  Only a local-mode session
without that setting gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Makes Spark remove the shuffle files of a query when it ends.
RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(app_name: str = "postlens", master: str | None = None, **conf: str) -> SparkSession:
    """A session with the settings the jobs assume: AQE on, UTC, no UI."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediate tables.

    Reads the session's checkpoint folder.  When none is configured, a
    local-mode session gets a fresh temporary folder; a cluster session
    raises, because a machine-local folder is not visible to executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder (HDFS, S3, ...)"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="postlens-"))
    return sc.getCheckpointDir().rstrip("/")


def new_output_dir(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing folder under the checkpoint root."""
    return f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def saved(df: DataFrame, label: str) -> DataFrame:
    """``df`` written under the checkpoint root and read from there.

    The shuffle files behind it are removed as soon as it is written, not when
    the JVM next collects garbage, so a job of several steps never holds the
    shuffles of more than one on disk.
    """
    spark = df.sparkSession
    path = new_output_dir(spark, label)
    before = spark.conf.get(RELEASE_SHUFFLES)
    spark.conf.set(RELEASE_SHUFFLES, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(RELEASE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and saved under the checkpoint root, with its
    lineage cut: later uses read the saved copy, and a lost executor costs a
    re-read, not a recomputation."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
