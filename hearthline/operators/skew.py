"""Join helpers that keep hot keys and repeated rows under control.

* ``split_hot_join`` joins a large fact side to a keyed side when a few keys
  may hold a large share of the fact rows (one house holding a tenth of all
  claims, say).  Hot keys are found with one partial aggregate; their fact
  rows are spread over several salt buckets and the matching rows of the other
  side are copied once per bucket, so no single task receives a whole hot key.
  Cold keys keep one bucket and cost nothing extra.
* ``date_in_range_join`` matches dated rows to ranges of the same key on
  (key, calendar bucket), so a row meets only the ranges open in its bucket.
* ``with_totals`` attaches a one-row aggregate to every row as a scalar
  subquery, without any join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_HOT_ROWS = 200_000


def repeated(df: DataFrame) -> DataFrame:
    """Keep ``df`` from being broadcast in the join that it goes into.

    Spark estimates a side's size from its compressed files and takes rows made by ``explode``
    as free, so it would send many times its broadcast limit through the driver.
    """
    return df.hint("merge")


def hot_keys(fact: DataFrame, keys: Sequence[str], hot_rows: int) -> DataFrame:
    """Keys holding more than ``hot_rows`` fact rows, with the bucket count for each.

    The result has at most ``rows(fact) / hot_rows`` rows.
    """
    return (fact.groupBy(*keys).count()
            .filter(F.col("count") > hot_rows)
            .select(*keys, F.ceil(F.col("count") / F.lit(hot_rows)).cast("int").alias("_splits")))


def split_hot_join(fact: DataFrame, other: DataFrame, keys: Sequence[str],
                   condition: Column | None = None, how: str = "inner",
                   spread_by: Sequence[str] | None = None,
                   hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """Equi-join ``fact`` to ``other`` on ``keys`` (plus ``condition``), splitting hot keys.

    ``how`` may be inner, left, left_semi or left_anti: every fact row lands in
    exactly one bucket and meets all ``other`` rows of its key there, so the
    result equals the plain join.  ``condition`` may refer to columns of both
    sides by name; the two sides must not share column names besides ``keys``.
    ``spread_by`` names fact columns hashed to pick a bucket (all fact columns
    by default).

    A key gets one bucket for every ``hot_rows`` rows, however many that is.
    Hot keys are found inside the query's own plan.  ``other`` is repeated by
    bucket here and often by calendar bucket before, so it is never broadcast.
    """
    if how not in ("inner", "left", "left_outer", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type {how!r}")
    hot = hot_keys(fact, keys, hot_rows)
    spread = [F.col(c) for c in (spread_by or fact.columns)]
    splits = F.coalesce(F.col("_splits"), F.lit(1))
    f = (fact.join(hot, list(keys), "left")
         .withColumn("_salt", F.pmod(F.xxhash64(*spread), splits).cast("int"))
         .drop("_splits"))
    o = (other.join(hot, list(keys), "left")
         .withColumn("_salt", F.explode(F.sequence(F.lit(0), splits - 1)))
         .drop("_splits"))
    join_cond = [f[k] == o[k] for k in keys] + [f["_salt"] == o["_salt"]]
    if condition is not None:
        join_cond.append(condition)
    joined = f.alias("_f").join(repeated(o.alias("_o")), join_cond, how)
    if how in ("left_semi", "left_anti"):
        return joined.drop("_salt")
    other_cols = [F.col(f"_o.{c}") for c in other.columns if c not in keys]
    return joined.select(*[F.col(f"_f.{c}") for c in fact.columns], *other_cols)


def with_totals(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Append the columns of the one-row ``totals`` to every row of ``df``.

    The totals become one uncorrelated scalar subquery (a struct of all their
    columns), evaluated once and inlined as a constant: no join at all.
    """
    packed = totals.select(F.struct(*totals.columns).alias("_totals")).scalar()
    out = df.withColumn("_totals", packed)
    return out.select(*df.columns, *[F.col(f"_totals.{c}").alias(c) for c in totals.columns])


def date_in_range_join(fact: DataFrame, ranges: DataFrame, keys: Sequence[str], date: str,
                       start: str, end: str, how: str = "inner",
                       spread_by: Sequence[str] | None = None,
                       hot_rows: int = DEFAULT_HOT_ROWS, bucket: str = "year") -> DataFrame:
    """Join fact rows to the ranges of the same key whose [start, end] holds the fact's date.

    Ranges with a missing bound or an end before their start match nothing.
    The calendar ``bucket`` ("year" or "month") of the date is part of the
    join key: each range is repeated once per bucket it touches, so a fact row
    meets only the ranges open in its bucket instead of every range of its
    key, and a key with a long history is spread over its buckets.  Years
    repeat a one-year term about twice; months bound the candidates more
    tightly at about thirteen copies.  Buckets that are still hot are salted
    by ``split_hot_join``.  Each matching pair appears exactly once.  Ranges are
    repeated only between the first and last date of the fact, so an open end
    such as 9999-12-31 costs no more than one on the last date.
    """
    if bucket not in ("year", "month"):
        raise ValueError("bucket must be 'year' or 'month'")
    step = F.expr(f"INTERVAL 1 {bucket.upper()}")
    bucket_key = "_range_bucket"
    f = fact.withColumn(bucket_key, F.trunc(date, bucket))
    dates = fact.agg(F.min(date).alias("_first_date"), F.max(date).alias("_last_date"))
    r = (with_totals(ranges.filter(F.col(start) <= F.col(end)), dates)
         .filter((F.col(start) <= F.col("_last_date")) & (F.col(end) >= F.col("_first_date")))
         .withColumn(bucket_key, F.explode(F.sequence(F.trunc(F.greatest(start, "_first_date"), bucket),
                                                      F.trunc(F.least(end, "_last_date"), bucket), step)))
         .drop("_first_date", "_last_date"))
    inside = (F.col(date) >= F.col(start)) & (F.col(date) <= F.col(end))
    joined = split_hot_join(f, r, [*keys, bucket_key], inside, how=how, spread_by=spread_by or fact.columns,
                            hot_rows=hot_rows)
    return joined.drop(bucket_key)
