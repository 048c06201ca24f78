"""Dealing documents out into shards of a bounded size by extendible hashing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthline.llm.directory import hash_buckets
from hearthline.llm.tables import read_table, settle

MEBIBYTE = 1 << 20


def shard_documents(documents: DataFrame, limit: int = 64 * MEBIBYTE) -> DataFrame:
    """The shard of each document: doc_id, shard, n_bytes, shard_bytes.

    A shard is named by the leading hash bits that its documents share ("all" without any). Only
    shards over `limit` bytes of UTF-8 text split on another bit. A document longer than the limit
    gets a shard of its own. Null texts have no bytes. Rows that repeat one doc_id until they exceed
    the limit have no bits to split on; those are dealt out by row, into shards named "r" and bits.
    """
    rows = settle(documents.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint").alias("size"),
                                   F.monotonically_increasing_id().alias("row")))
    placed = hash_buckets(rows.withColumn("hash", F.xxhash64("doc_id")), limit)
    stuck = (F.col("bucket_size") > limit) & (F.col("members") > 1)
    repeated = placed.where(stuck)
    named = _named(placed.where(~stuck), "")
    if repeated.isEmpty():
        return named
    by_row = repeated.select("doc_id", "size", "row", F.xxhash64("row").alias("hash"))
    return named.union(_named(hash_buckets(by_row, limit), "r"))


def _named(placed: DataFrame, letter: str) -> DataFrame:
    bits = F.lpad(F.bin("prefix"), F.col("depth"), F.lit("0"))
    name = F.when(F.col("depth") == 0, "all").otherwise(F.concat(F.lit(letter), bits))
    return placed.select("doc_id", name.alias("shard"), F.col("size").alias("n_bytes"),
                         F.col("bucket_size").alias("shard_bytes"))


def write_shards(documents: DataFrame, folder: str, limit: int = 64 * MEBIBYTE) -> None:
    """Write the documents as Parquet, one subfolder for each shard; the folder must not exist yet.

    Rows that share a doc_id stay together here, in one shard.
    """
    shards = shard_documents(documents, limit).groupBy("doc_id").agg(F.min("shard").alias("shard"))
    rows = documents.join(shards.withColumnRenamed("doc_id", "_id"), F.col("doc_id").eqNullSafe(F.col("_id"))).drop("_id")
    rows.repartition("shard").write.partitionBy("shard").parquet(folder)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its shard, for writing the corpus in files of at most 64 MiB of text."""
    return shard_documents(read_table(spark, data_dir, "documents"))
