"""Ordered scans that stay parallel when one key holds a large share of rows.

A plain window ``partitionBy(key).orderBy(...)`` sends every row of a key to
one task, so a house holding a tenth of all claims becomes a tenth of the
job in a single task.  These helpers split each key's ordered rows into
buckets that follow the order (a calendar day or year, or a block of ids),
scan each (key, bucket) on its own, and carry the running value across
buckets through a small per-bucket summary whose size is bounded by the number
of buckets, not by the number of rows.

The bucket column must be non-decreasing in the scan order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_PRECEDING = (Window.unboundedPreceding, -1)
_UP_TO_HERE = (Window.unboundedPreceding, Window.currentRow)


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def prefix_max(df: DataFrame, keys: Sequence[str], bucket: str, order: Sequence[str | Column],
               value: str, output: str) -> DataFrame:
    """Add ``output``: the max of ``value`` over the rows before each row within ``keys``.

    Rows are ordered by ``order`` (which must make the order strict);
    ``bucket`` must be non-decreasing in that order.  The first row of a key
    gets null.  ``value`` may be a struct, which turns this into "the previous
    row" when ``value`` is the ordering struct itself.
    """
    keys = list(keys)
    within = Window.partitionBy(*keys, bucket).orderBy(*_cols(order)).rowsBetween(*_PRECEDING)
    scanned = df.withColumn("_max_in_bucket", F.max(value).over(within))
    per_bucket = df.groupBy(*keys, bucket).agg(F.max(value).alias("_bucket_max"))
    across = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(*_PRECEDING)
    carried = (per_bucket.withColumn("_max_before_bucket", F.max("_bucket_max").over(across))
               .drop("_bucket_max"))
    return (scanned.join(carried, [*keys, bucket], "left")
            .withColumn(output, F.greatest("_max_in_bucket", "_max_before_bucket"))
            .drop("_max_in_bucket", "_max_before_bucket"))


def running_count(df: DataFrame, keys: Sequence[str], bucket: str, order: Sequence[str | Column],
                  flag: str, output: str) -> DataFrame:
    """Add ``output``: how many rows up to and including this one have ``flag`` true."""
    keys = list(keys)
    flag_int = F.col(flag).cast("long")
    within = Window.partitionBy(*keys, bucket).orderBy(*_cols(order)).rowsBetween(*_UP_TO_HERE)
    scanned = df.withColumn("_count_in_bucket", F.sum(flag_int).over(within))
    per_bucket = df.groupBy(*keys, bucket).agg(F.sum(flag_int).alias("_bucket_count"))
    across = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(*_PRECEDING)
    carried = (per_bucket.withColumn("_count_before_bucket",
                                     F.coalesce(F.sum("_bucket_count").over(across), F.lit(0)))
               .drop("_bucket_count"))
    return (scanned.join(carried, [*keys, bucket], "left")
            .withColumn(output, F.col("_count_in_bucket") + F.col("_count_before_bucket"))
            .drop("_count_in_bucket", "_count_before_bucket"))


def previous_row(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: str,
                 output: str) -> DataFrame:
    """Add ``output``: a struct of the ``order`` columns of the row just before, or null."""
    ordering = F.struct(*[F.col(c) for c in order])
    return (prefix_max(df.withColumn("_ordering", ordering), keys, bucket, list(order),
                       "_ordering", output)
            .drop("_ordering"))


def interval_islands(df: DataFrame, keys: Sequence[str], start: str, end: str, tiebreak: str,
                     max_gap_days: int, output: str = "island") -> DataFrame:
    """Number the runs of intervals that chain together within ``keys``.

    Intervals are taken in order of (start, tiebreak).  An interval continues
    the current run when its start is at most ``max_gap_days`` days after the
    latest end seen so far in the key; otherwise it opens a new run.  Adds
    ``output`` (1, 2, ... per key).  Buckets are calendar years of the start.
    """
    keys = list(keys)
    order = [start, tiebreak]
    with_bucket = df.withColumn("_start_year", F.year(start))
    scanned = prefix_max(with_bucket, keys, "_start_year", order, end, "_prior_end")
    opens = (F.col("_prior_end").isNull()
             | (F.col(start) > F.date_add(F.col("_prior_end"), max_gap_days)))
    flagged = scanned.withColumn("_opens", opens)
    return (running_count(flagged, keys, "_start_year", order, "_opens", output)
            .drop("_start_year", "_prior_end", "_opens"))


def totals_before(events: DataFrame, asked: DataFrame, keys: Sequence[str], day: str,
                  values: Sequence[str]) -> DataFrame:
    """Sums of ``values`` over the events of a key dated before a day, for every asked key and day.

    Events and asked days are first reduced to one row per key and day, so a
    key has at most as many rows to scan as there are days, however many
    events it holds.  Rows without a key or day take no part.
    """
    keys = list(keys)
    per_day = (events.select(*keys, day, *values)
               .unionByName(asked.select(*keys, day).distinct(), allowMissingColumns=True)
               .dropna(subset=[*keys, day])
               .groupBy(*keys, day).agg(*[F.sum(v).alias(v) for v in values]))
    earlier = Window.partitionBy(*keys).orderBy(day).rowsBetween(*_PRECEDING)
    return per_day.select(*keys, day, *[F.coalesce(F.sum(v).over(earlier), F.lit(0)).alias(v) for v in values])
