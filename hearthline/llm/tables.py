"""Reading the corpus tables and cutting lineage between the steps of a job."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthline.session import ensure_checkpoint_dir, work_dir


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet file or folder `<name>.parquet` in data_dir."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def settle(df: DataFrame) -> DataFrame:
    """Compute df once into the shared checkpoint folder, so later steps and lost executors don't redo it."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def store(df: DataFrame) -> DataFrame:
    """Like settle, but as a Parquet table: smaller, and read by column. The folder is shared and new each time."""
    folder = work_dir(df.sparkSession, "table")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Queries built and run within leave no shuffle files behind. Meant for queries that run once."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, before)


def with_row_keys(documents: DataFrame) -> DataFrame:
    """The documents with a `row key` that no two rows share; keys sort by doc_id, nulls last.

    Rows of a table as read from Parquet are known by file and place, so all jobs see the same keys.
    Other rows are numbered and settled first.
    """
    try:
        rows = documents.select("*", F.xxhash64("_metadata.file_path").alias("row file"), F.col("_metadata.row_index").alias("row place"))
    except AnalysisException:
        rows = settle(documents.select("*", F.lit(0).cast("bigint").alias("row file"), F.monotonically_increasing_id().alias("row place")))
    key = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row file", "row place")
    return rows.withColumn("row key", key).drop("row file", "row place")


def with_keys(keyed: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows whose `row key` is among the keys (column doc_id), without it."""
    return keyed.join(keys.select(F.col("doc_id").alias("row key")), "row key", "left_semi").drop("row key")
