"""Claim streams: claim-cap alerts per house and monthly counts with late claims.

Claims are deduplicated on claim id by Spark's streaming ``dropDuplicates``
(state partitioned by claim id); per-house counts are a streaming aggregate.
Each micro-batch writes its output once per batch id, so a replayed batch
adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hearthline.operators.ordered import prefix_max
from hearthline.streaming.sinks import read_batches, write_once

CLAIM_SCHEMA = "claim_id bigint, house_id bigint, customer_id bigint, claim_date date"
COUNT_SCHEMA = "house_id bigint, claim_count bigint"
ALERT_SCHEMA = "house_id bigint, alert_claim_count bigint"
CLAIM_CAP = 5


class QueryGroup:
    """Streaming queries started together over one source, awaited and stopped together."""

    def __init__(self, *queries: StreamingQuery):
        self.queries = list(queries)

    def awaitTermination(self) -> None:
        for q in self.queries:
            q.awaitTermination()

    def stop(self) -> None:
        for q in self.queries:
            q.stop()


def start_claim_cap_alerts(stream: DataFrame, out_dir: str, checkpoint: str, cap: int = CLAIM_CAP,
                           available_now: bool = True) -> QueryGroup:
    """Count distinct claims per house and append one alert per house once it passes ``cap``.

    Two queries read the claim stream.  One stores each distinct claim (for
    finding the claim that passed the cap).  The other keeps the distinct
    claim count per house as a streaming aggregate in the state store and,
    per micro-batch, appends the updated counts and an alert for each house
    newly over the cap that has no alert yet.  Claims are deduplicated on
    claim id by streaming ``dropDuplicates``.
    """
    spark = stream.sparkSession
    distinct_claims = stream.filter(F.col("house_id").isNotNull()).dropDuplicates(["claim_id"])
    counts = distinct_claims.groupBy("house_id").agg(F.count(F.lit(1)).alias("claim_count"))

    def store(batch: DataFrame, batch_id: int) -> None:
        write_once(batch, f"{out_dir}/claims", batch_id)

    def alert(updates: DataFrame, batch_id: int) -> None:
        updates = updates.persist()
        write_once(updates.sortWithinPartitions("house_id"), f"{out_dir}/counts", batch_id)
        alerted = read_batches(spark, f"{out_dir}/alerts", ALERT_SCHEMA, before=batch_id).select("house_id")
        fresh = (updates.filter(F.col("claim_count") > cap).join(alerted, "house_id", "left_anti")
                 .withColumnRenamed("claim_count", "alert_claim_count"))
        write_once(fresh, f"{out_dir}/alerts", batch_id)
        updates.unpersist()

    def started(df: DataFrame, sink, name: str, mode: str) -> StreamingQuery:
        writer = (df.writeStream.outputMode(mode).foreachBatch(sink)
                  .option("checkpointLocation", f"{checkpoint.rstrip('/')}/{name}"))
        return (writer.trigger(availableNow=True) if available_now else writer).start()

    return QueryGroup(started(distinct_claims, store, "claims", "append"),
                      started(counts, alert, "counts", "update"))


def kth_claim(claims: DataFrame, houses: DataFrame, k: int) -> DataFrame:
    """The k-th claim of each given house ordered by claim date (undated last), then id.

    Claims are counted per (house, date) first; a running count over the
    dates of each house (at most one row per calendar day) finds the day
    holding the k-th claim, and only that day's claims are ranked.
    """
    mine = claims.join(houses.select("house_id"), "house_id", "left_semi")
    per_day = mine.groupBy("house_id", "claim_date").agg(F.count(F.lit(1)).alias("_n"))
    by_day = Window.partitionBy("house_id").orderBy(F.col("claim_date").asc_nulls_last())
    running = per_day.withColumn("_upto", F.sum("_n").over(by_day.rowsBetween(Window.unboundedPreceding, 0)))
    target = (running.filter((F.col("_upto") >= k) & (F.col("_upto") - F.col("_n") < k))
              .select(F.col("house_id").alias("_house"), F.col("claim_date").alias("_day"),
                      (F.lit(k) - (F.col("_upto") - F.col("_n"))).alias("_pos")))
    day_claims = (mine.join(target, (F.col("house_id") == F.col("_house"))
                            & F.col("claim_date").eqNullSafe(F.col("_day")))
                  .select("house_id", "claim_id", "claim_date", "_pos"))
    ranked = day_claims.withColumn("_rank", F.row_number().over(
        Window.partitionBy("house_id", "claim_date").orderBy("claim_id")))
    return ranked.filter(F.col("_rank") == F.col("_pos")).select("house_id", "claim_id", "claim_date")


def claim_cap_alerts_result(spark: SparkSession, out_dir: str, cap: int = CLAIM_CAP) -> DataFrame:
    """Alerted houses with their final distinct claim count and the claim that passed the cap."""
    alerts = read_batches(spark, f"{out_dir}/alerts", ALERT_SCHEMA).select("house_id").distinct()
    counts = (read_batches(spark, f"{out_dir}/counts", COUNT_SCHEMA)
              .groupBy("house_id").agg(F.max("claim_count").alias("claim_count")))
    claims = read_batches(spark, f"{out_dir}/claims", CLAIM_SCHEMA).drop("batch_id")
    passing = kth_claim(claims, alerts, cap + 1).select(
        "house_id", F.col("claim_id").alias("sixth_claim_id"), F.col("claim_date").alias("sixth_claim_date"))
    return alerts.join(counts, "house_id").join(passing, "house_id", "left").select(
        "house_id", "claim_count", "sixth_claim_id", "sixth_claim_date")


STREAM_CLAIM_CAP_ALERTS_SQL = """
WITH d AS (SELECT DISTINCT claim_id, house_id, claim_date FROM claim_history WHERE house_id IS NOT NULL),
n AS (SELECT house_id, count(DISTINCT claim_id) AS claim_count FROM d GROUP BY house_id HAVING count(DISTINCT claim_id) > 5),
r AS (SELECT house_id, claim_id, claim_date,
             row_number() OVER (PARTITION BY house_id ORDER BY claim_date ASC NULLS LAST, claim_id) AS rn FROM d)
SELECT n.house_id, n.claim_count, r.claim_id AS sixth_claim_id, r.claim_date AS sixth_claim_date
FROM n JOIN r ON r.house_id = n.house_id AND r.rn = 6
"""


DATED_SCHEMA = "claim_id bigint, claim_date date"
ID_BLOCK = 1 << 16   # claims per block of ids in the ordered scan
LATE_AFTER_DAYS = 30


def late_flags(claims: DataFrame) -> DataFrame:
    """Dated claims with ``late``: dated more than 30 days before the latest
    claim date among claims with a smaller id.
    """
    dated = claims.filter(F.col("claim_date").isNotNull()).select("claim_id", "claim_date")
    blocks = dated.withColumn("_block", F.floor(F.col("claim_id") / F.lit(ID_BLOCK)))
    scanned = prefix_max(blocks, [], "_block", ["claim_id"], "claim_date", "_latest_before")
    return scanned.withColumn("late", F.coalesce(
        F.col("claim_date") < F.date_sub("_latest_before", LATE_AFTER_DAYS), F.lit(False)))


def start_claims_by_month(stream: DataFrame, out_dir: str, checkpoint: str,
                          available_now: bool = True) -> StreamingQuery:
    """Store the dated claims as they arrive, in any order, for ``claims_by_month_result``."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_once(batch.filter(F.col("claim_date").isNotNull()).select("claim_id", "claim_date"),
                   f"{out_dir}/claims", batch_id)

    writer = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def claims_by_month_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """Claims and late claims per month among all claims that have arrived.

    A late claim counts in the month it belongs to.  Lateness follows the
    claim ids, so it doesn't depend on the order or batches of arrival.
    """
    flagged = late_flags(read_batches(spark, f"{out_dir}/claims", DATED_SCHEMA))
    return (flagged.groupBy(F.trunc("claim_date", "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("claims"), F.count(F.when(F.col("late"), 1)).alias("late_claims")))


STREAM_CLAIMS_BY_MONTH_SQL = """
WITH d AS (SELECT claim_id, claim_date,
             max(claim_date) OVER (ORDER BY claim_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest
           FROM claim_history)
SELECT CAST(date_trunc('month', claim_date) AS DATE) AS month, count(*) AS claims,
       count(*) FILTER (WHERE claim_date < latest - INTERVAL 30 DAY) AS late_claims
FROM d WHERE claim_date IS NOT NULL GROUP BY 1
"""
