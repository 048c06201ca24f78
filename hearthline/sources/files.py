"""Table rewrites on shared storage: deduplicated payments and year-partitioned claims."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthline.plans.payments import dedupe_payments


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def replace_folder(spark: SparkSession, staged: str, target: str) -> str | None:
    """Put the complete folder ``staged`` in place of ``target``.

    The old ``target`` is renamed aside (never deleted) and its new path
    returned, so readers never see a half-written folder and the previous
    version stays available until its owner removes it.
    """
    fs, target_path = _fs(spark, target)
    jvm = spark.sparkContext._jvm
    previous = None
    if fs.exists(target_path):
        previous = f"{target.rstrip('/')}.previous-{uuid.uuid4().hex}"
        if not fs.rename(target_path, jvm.org.apache.hadoop.fs.Path(previous)):
            raise OSError(f"could not move {target} aside")
    if not fs.rename(jvm.org.apache.hadoop.fs.Path(staged), target_path):
        raise OSError(f"could not move {staged} to {target}")
    return previous


def write_deduplicated_payments(payments: DataFrame, target: str) -> DataFrame:
    """Write one row per distinct payment row, with its copy count, and read it back."""
    dedupe_payments(payments).write.mode("errorifexists").parquet(target)
    return payments.sparkSession.read.parquet(target)


PARTITION_CLAIMS_BY_YEAR_SQL = """
SELECT CAST(year(claim_date) AS INTEGER) AS claim_year, count(*) AS claims,
       min(claim_id) AS first_claim_id, max(claim_id) AS last_claim_id
FROM claim_history GROUP BY 1
"""


def partition_claims_by_year(claims: DataFrame, target: str) -> DataFrame:
    """Rewrite the claims as a folder partitioned by claim year, replacing ``target`` when complete.

    Rows land unchanged in exactly one partition (undated claims in the null
    partition).  The new folder is written next to the target and only then
    swapped in.  Returns one row per partition, read back from the new folder.
    """
    spark = claims.sparkSession
    staged = f"{target.rstrip('/')}.staging-{uuid.uuid4().hex}"
    (claims.withColumn("claim_year", F.year("claim_date"))
     .hint("rebalance", "claim_year")  # large years split over several tasks and files
     .write.partitionBy("claim_year").parquet(staged))
    replace_folder(spark, staged, target)
    written = spark.read.parquet(target)
    return (written.groupBy(F.col("claim_year").cast("int").alias("claim_year"))
            .agg(F.count(F.lit(1)).alias("claims"), F.min("claim_id").alias("first_claim_id"),
                 F.max("claim_id").alias("last_claim_id")))
