"""Exact duplicates through an extendible-hash index of all distinct texts.

Tasks own hash keys. Under each key they chain the texts that share it and compare whole texts,
so a collision never joins different ones. Copies collapse on the reading side first, which
keeps a text that fills a third of the corpus from travelling more than once per reading task.
The index lies in the shared checkpoint folder; its buckets split as they fill.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthline.llm.directory import hash_buckets, leading_bits
from hearthline.llm.tables import read_table, settle

#: Directories of up to so many hash bits (a few MB) are sent to all tasks.
SMALL_DIRECTORY = 16


def normalised(text: Column) -> Column:
    """The text with each run of ASCII white space as one space; null counts as empty."""
    return F.coalesce(F.regexp_replace(text, r"[\x20\x09-\x0D]+", " "), F.lit(""))


def text_index(documents: DataFrame, bucket_entries: int = 1_000_000) -> DataFrame:
    """One entry for each distinct text: hash, text_sha256, keep_id, group_size, and its bucket's depth and prefix.

    keep_id is the smallest doc_id of the text's documents (null if they have none).
    """
    keyed = documents.select("doc_id", normalised(F.col("text")).alias("text"))
    owned = keyed.groupBy(F.xxhash64("text").alias("hash"), "text").agg(
        F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    entries = owned.select("hash", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size",
                           F.lit(1).cast("bigint").alias("size"))
    return hash_buckets(settle(entries), bucket_entries).drop("size", "bucket_size", "members")


def directory(index: DataFrame, depth: int) -> DataFrame:
    """The bucket of each run of `depth` leading hash bits; a bucket with fewer bits has several slots."""
    spare = (F.lit(depth) - F.col("depth")).cast("int")
    first = F.call_function("shiftleft", F.col("prefix"), spare)
    last = first + F.call_function("shiftleft", F.lit(1).cast("bigint"), spare) - 1
    return index.select("depth", "prefix").distinct().select(
        F.explode(F.sequence(first, last)).alias("_slot"), F.struct("depth", "prefix").alias("_bucket"))


def look_up(documents: DataFrame, index: DataFrame) -> DataFrame:
    """Documents with their text's index entry: keep_id, group_size, text_sha256, and kept.

    The directory leads from the leading bits of a text's hash to its bucket, and only that bucket is searched.
    Documents with an unknown text get nulls and are kept. Rows that repeat a doc_id are kept or
    dropped together.
    """
    text = normalised(F.col("text"))
    depth = index.agg(F.max("depth")).first()[0] or 0
    entry = index.select(F.struct("depth", "prefix").alias("_bucket"), F.col("hash").alias("_key"), "text_sha256",
                         "keep_id", "group_size", F.lit(True).alias("_known"))
    own = documents.drop("keep_id", "group_size", "text_sha256", "kept").select(
        "*", F.xxhash64(text).alias("_key"), F.sha2(text, 256).alias("text_sha256"))
    slots = directory(index, depth)
    if depth <= SMALL_DIRECTORY:
        slots = F.broadcast(slots)
    addressed = own.withColumn("_slot", leading_bits(F.col("_key"), depth)).join(slots, "_slot", "left")
    found = addressed.join(entry, ["_bucket", "_key", "text_sha256"], "left")
    kept = F.col("doc_id").eqNullSafe(F.col("keep_id")) | F.col("_known").isNull()
    return found.withColumn("kept", kept).select(*own.columns[:-2], "text_sha256", "keep_id", "group_size", "kept")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the document that stands for its text, the number of copies, and whether it stays."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return look_up(documents, text_index(documents)).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")
