"""Mixing sources to target weights along a training curriculum.

Each source has a share of the mix and a weight that rises or falls during training. A document's
place in its source, in words, is a place on the source's cumulative demand; inverting the integral
of the weight schedule gives the moment of training at which the document is due.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearthline.llm.directory import leading_bits
from hearthline.llm.tables import read_table, settle, with_row_keys

#: Running totals are taken within 2 ** BUCKET_BITS ranges of each source.
BUCKET_BITS = 12


def source_targets(sizes: DataFrame, weights: tuple[float, ...], total: float, most: float) -> DataFrame:
    """Words to take from each source (source, source_size): adds weight, target and tilt.

    Sources in code-point order, null last, get the weights in turn. The mix has `total` times the
    words there are, shared by weight; no source gives over `most` times its words, and the rest is
    shared among the others. With sources ordered by how soon they reach their limit, the level at
    which the others end is the largest that any prefix of full sources leaves.
    tilt is how much a source's weight falls (or rises, below 0) from start to end of training:
    heavy sources come late.
    """
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weighed = sizes.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), turn + 1))
    soonest = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    full, everything = soonest.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = F.sum("source_size").over(everything) * total - F.coalesce(F.sum("source_size").over(full), F.lit(0)) * most
    sharing = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(full), F.lit(0.0))
    levelled = weighed.withColumn("level", left / sharing)
    target = F.least(F.col("source_size") * most, F.max("level").over(everything) * F.col("weight"))
    tilt = 0.5 - F.lit((max(weights) - min(weights)) or 1.0) ** -1 * (F.col("weight") - min(weights))
    return levelled.select("source", "source_size", "weight", target.cast("double").alias("target"),
                           tilt.alias("tilt"))


def due(share: Column, tilt: Column) -> Column:
    """The time from 0 to 1 by which a source has given this share of its words.

    Its weight runs from 1 + tilt to 1 - tilt, so by time t it has given (1 + tilt) t - tilt t^2.
    """
    root = F.sqrt((1 + tilt) ** 2 - 4 * tilt * share)
    return F.when(F.abs(tilt) < 1e-9, share).otherwise((1 + tilt - root) / (2 * tilt))


def plan_mix(documents: DataFrame, weights: tuple[float, ...] = (5, 2, 1), total: float = 1.5, most: float = 2.0,
             seed: int = 0, key: str = "doc_id") -> DataFrame:
    """How often each document is trained on, and when.

    Returns the key as doc_id, source, size (words between ASCII white space), source_size, target, copies
    and position (time from 0 to 1 of the first copy). Documents of a source queue up in the order of a
    hash of the seed and their doc_id (or text, without one); the key settles ties. The queue is gone
    through as often as the target holds all of it; then its first documents come once more, up to the one
    whose middle passes the target. Null texts have size 0, and documents of size 0 follow the same rule.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")
    rows = settle(documents.select(F.col(key).alias("doc_id"), "source", size.alias("size"),
                                   F.xxhash64(F.lit(seed), "doc_id", F.when(F.col("doc_id").isNull(), F.col("text"))).alias("hash")))
    rows = rows.withColumn("range", leading_bits(F.col("hash"), BUCKET_BITS))
    ranges = settle(rows.groupBy("source", "range").agg(F.sum("size").alias("words")))
    sources = source_targets(ranges.groupBy("source").agg(F.sum("words").alias("source_size")), weights, total, most)
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select("source", "range", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("before"))
    same = lambda other: F.col("source").eqNullSafe(F.col(other))
    ranges = ranges.join(sources.withColumnRenamed("source", "_source"), same("_source")).select(
        F.col("source").alias("_source"), F.col("range").alias("_range"), "before", "source_size", "target", "tilt")
    queue = Window.partitionBy("source", "range").orderBy("hash", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("inside", F.coalesce(F.sum("size").over(queue), F.lit(0))).join(
        ranges, same("_source") & (F.col("range") == F.col("_range")))
    start = F.col("before") + F.col("inside")
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.col("target") - passes * F.col("source_size")
    copies = passes + F.when((rest > 0) & (start + F.col("size") / 2 <= rest), 1).otherwise(0)
    share = F.when(F.col("target") > 0, F.least(F.lit(1.0), start / F.col("target"))).otherwise(0.0)
    return placed.select("doc_id", "source", "size", "source_size", "target", copies.cast("int").alias("copies"),
                         due(share, F.col("tilt")).alias("position"), "tilt", start.alias("start"))


def turns() -> Column:
    """The times at which a planned document is trained on, one for each copy."""
    return F.transform(F.sequence(F.lit(0), F.col("copies") - 1), lambda k: due(F.least(
        F.lit(1.0), (k * F.col("source_size") + F.col("start")) / F.col("target")), F.col("tilt")))


def training_order(plan: DataFrame, key: str = "doc_id") -> DataFrame:
    """Every copy of the planned documents in the order of training: the key, size, time and `begins`.

    begins is the number of words trained on before the copy. Copies are sorted by time into ranges, and
    each range counts on from the words of the ranges before it. Copies due at once go by doc_id and size.
    """
    order = ("time", "doc_id", "size")
    copies = plan.where("copies > 0").withColumn("time", F.explode(turns())).select(*dict.fromkeys((key, *order)))
    ranges = settle(copies.orderBy(*order).withColumn("range", F.spark_partition_id()))
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.groupBy("range").agg(F.sum("size").alias("words")).select(
        "range", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("before"))
    inside = Window.partitionBy("range").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return ranges.withColumn("inside", F.coalesce(F.sum("size").over(inside), F.lit(0))).join(starts, "range").select(
        key, "size", "time", (F.col("before") + F.col("inside")).alias("begins"))


def mix_documents(documents: DataFrame, **options: object) -> DataFrame:
    """The documents in training order, each as often as plan_mix takes it, in their own columns.

    Each row is planned for itself, also if rows share their doc_id or have none. Null texts and sources
    count as in plan_mix.
    """
    keyed = with_row_keys(documents)
    plan = plan_mix(keyed, key="row key", **options).where("copies > 0")
    times = plan.select(F.col("doc_id").alias("_id"), turns().alias("_times"))
    found = keyed.join(times, F.col("row key") == F.col("_id"))
    return found.select(*documents.columns, F.explode("_times").alias("_time")).orderBy("_time").drop("_time")


def with_phase(documents: DataFrame, phases: int) -> DataFrame:
    """Documents in training order with their `phase` of training: 0 to phases - 1, each with as many rows.

    The order is that in which Spark wrote the table's files, or that of the rows if it comes from none.
    Only the places where phases begin reach the driver.
    """
    try:
        file = F.col("_metadata.file_name")
        number = F.coalesce(F.regexp_extract(file, r"^part-(\d+)", 1).try_cast("bigint"), F.lit(-1))
        rows = documents.withColumn("row place", F.struct(number.alias("part"), file.alias("file"),
                                                          F.col("_metadata.row_index").alias("row")))
    except AnalysisException:
        rows = settle(documents.withColumn("row place", F.struct(
            F.lit(0).cast("bigint").alias("part"), F.lit("").alias("file"), F.monotonically_increasing_id().alias("row"))))
        part = F.shiftright("row place.row", 33)  # Spark numbers the rows of each partition from a multiple of 2^33
        rows = rows.withColumn("row place", F.struct(part.alias("part"), F.lit("").alias("file"),
                                                     (F.col("row place.row") - F.shiftleft(part, 33)).alias("row")))
    files = rows.groupBy("row place.part", "row place.file").agg(F.count("*").alias("n"))
    end = F.sum("n").over(Window.orderBy("part", "file"))
    starts = files.select("part", "file", "n", end.alias("end"), F.sum("n").over(Window.partitionBy()).alias("all")).select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(phases - 1))).alias("phase")).withColumn(
        "row", F.floor(F.col("phase") * F.col("all") / phases) - F.col("end") + F.col("n")).where("row >= 0 AND row < n")
    phase = F.lit(-1)
    for start in starts.select("part", "file", "row").collect():  # one row for each phase
        phase += (F.col("row place") >= F.struct(*[F.lit(v).cast(t) for v, t in zip(start, ("bigint", "string", "bigint"))])).cast("int")
    return rows.withColumn("phase", phase).drop("row place")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its words, its source's words and target, and the words that the mix takes of it.

    position and begins tell when its first copy is due: as a time from 0 to 1, and in words of training
    (null for documents that the mix leaves out).
    """
    plan = settle(plan_mix(read_table(spark, data_dir, "documents")).withColumn("row", F.monotonically_increasing_id()))
    mixed = training_order(plan, "row").groupBy("row").agg(F.sum("size").alias("taken"), F.min("begins").alias("begins"))
    return plan.join(mixed, "row", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"), "position", "begins")
