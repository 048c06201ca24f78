"""Spark session settings and shared work folders.

Jobs that cut lineage or write intermediate tables put them under the folder
named by ``spark.checkpoint.dir``; on a cluster that must be shared storage
that every executor can reach.  The setting is read from the session and
never invented here.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings that suit the jobs in this package at any scale: adaptive execution
# re-plans joins and coalesces small shuffle partitions at run time, and the
# skew-join rule splits oversized join partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "hearthline",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    This is the session's ``spark.checkpoint.dir`` setting, which is also
    installed as the context's checkpoint folder when the context has none.
    Without the setting, a checkpoint folder already set on the context is
    used.  Raises when neither is configured.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if configured:
        if not current:
            sc.setCheckpointDir(configured)
        return configured
    if current:
        return current.rstrip("/").rsplit("/", 1)[0] if _is_spark_subdir(current) else current
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at shared storage "
        "(for example an HDFS or object-store folder) before running jobs "
        "that checkpoint or stage tables")


def _is_spark_subdir(path: str) -> bool:
    # SparkContext.setCheckpointDir appends a random UUID folder of its own.
    last = path.rstrip("/").rsplit("/", 1)[-1]
    try:
        uuid.UUID(last)
        return True
    except ValueError:
        return False


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure DataFrame.checkpoint() has a folder to write to."""
    checkpoint_root(spark)


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the shared checkpoint root."""
    return f"{checkpoint_root(spark).rstrip('/')}/hearthline-work/{name}-{uuid.uuid4().hex}"
