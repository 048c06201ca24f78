"""Exactly-once batch output for ``foreachBatch`` sinks, and stream sources.

A micro-batch may run again after a failure.  Each batch therefore writes its
output to a folder named after its batch id, first into a private staging
folder that is renamed into place when complete.  If the folder already
exists the batch ran before with the same input and state (Spark replays a
batch deterministically from its checkpoint), so the replay writes nothing.
Nothing is ever deleted.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthline.sources.files import _fs, path_exists
from hearthline.sources.tables import FEEDS, TABLES


def table_stream(spark: SparkSession, folder: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of table or feed ``name`` arriving in ``folder``.

    Each trigger takes all new files, or at most ``max_files_per_trigger``.
    """
    reader = spark.readStream.schema(TABLES[name].schema if name in TABLES else FEEDS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def stored_table_stream(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream ``data_dir/<name>.parquet``, whether it is one file or a folder of part files."""
    # Spark takes a plain path for a folder; a pattern, here matching one name, may also be a file.
    return table_stream(spark, f"{data_dir.rstrip('/')}/[{name[0]}]{name[1:]}.parquet", name)


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id}"


def write_once(df: DataFrame, root: str, batch_id: int, *partition_by: str) -> bool:
    """Write ``df`` as ``root/batch_id=<id>`` unless that folder exists; True if written."""
    spark = df.sparkSession
    target = batch_folder(root, batch_id)
    if path_exists(spark, target):
        return False
    staged = f"{root.rstrip('/')}/_staging/{uuid.uuid4().hex}"
    df.write.partitionBy(*partition_by).parquet(staged)
    fs, target_path = _fs(spark, target)
    jvm = spark.sparkContext._jvm
    fs.mkdirs(target_path.getParent())
    if not fs.rename(jvm.org.apache.hadoop.fs.Path(staged), target_path):
        if not path_exists(spark, target):
            raise OSError(f"could not publish batch {batch_id} to {target}")
    return True


def read_batches(spark: SparkSession, root: str, schema: str,
                 before: int | None = None) -> DataFrame:
    """All batch folders under ``root`` (optionally those with a smaller batch id) as one table.

    The result has the given columns plus ``batch_id``; it is empty when no
    batch has been written yet.
    """
    full_schema = f"{schema}, batch_id bigint"
    if not path_exists(spark, root):
        return spark.createDataFrame([], full_schema)
    df = (spark.read.schema(full_schema).option("basePath", root)
          .option("pathGlobFilter", "*.parquet").parquet(f"{root.rstrip('/')}/batch_id=*"))
    return df.filter(F.col("batch_id") < before) if before is not None else df
