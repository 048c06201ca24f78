"""Extendible-hash directories: buckets addressed by as many leading hash bits as their size asks for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearthline.llm.tables import settle

#: Bits by which the directory can grow at each reading of the hashes.
STEP = 10
BITS = 60


def leading_bits(hashed: Column, depth: Column | int) -> Column:
    """The first `depth` bits of a 64-bit hash, as a number."""
    return F.when(F.lit(depth) == 0, F.lit(0).cast("bigint")).otherwise(
        F.call_function("shiftrightunsigned", hashed, (F.lit(64) - F.lit(depth)).cast("int")))


def hash_buckets(rows: DataFrame, limit: int) -> DataFrame:
    """Rows (hash bigint, size bigint, ...) with their bucket: depth and prefix, its leading hash bits.

    All rows start in one bucket. While a bucket of several rows exceeds the limit, it alone splits on
    the next bit. The splits are worked out on sums per prefix, STEP bits at a time: a row belongs to the
    shallowest prefix whose sum fits, and only rows without one go on to the next bits. Equal hashes
    stay together, so a bucket exceeds the limit only if all its rows have one hash.
    """
    done, depth, rest = None, 0, rows
    while True:
        deep = depth + STEP
        sums = rest.groupBy(leading_bits(F.col("hash"), deep).alias("slot")).agg(
            F.sum("size").alias("size"), F.count("*").alias("members"))
        levels = F.explode(F.sequence(F.lit(depth), F.lit(deep)))
        nodes = sums.select("slot", "size", "members", levels.alias("depth")).withColumn(
            "prefix", F.expr(f"shiftright(slot, {deep} - depth)"))
        fits = nodes.groupBy("depth", "prefix").agg(
            F.sum("size").alias("bucket_size"), F.sum("members").alias("members")).where(
            (F.col("bucket_size") <= limit) | (F.col("members") == 1) | (F.lit(deep) >= BITS) & (F.col("depth") == deep))
        chosen = nodes.select("slot", "depth", "prefix").join(fits, ["depth", "prefix"]).groupBy("slot").agg(
            F.min(F.struct("depth", "prefix", "bucket_size", "members")).alias("bucket"))
        placed = settle(rest.withColumn("slot", leading_bits(F.col("hash"), deep)).join(chosen, "slot", "left"))
        found = placed.where("bucket IS NOT NULL").select(*rows.columns, "bucket.*")
        done = found if done is None else done.union(found)
        rest = placed.where("bucket IS NULL").select(*rows.columns)
        if deep >= BITS or rest.isEmpty():
            return done
        depth = deep
