"""Payment streams: row validation, running totals per claim, guarded batch inserts.

Redelivered rows are dropped by Spark's streaming ``dropDuplicates`` over all
five columns, whose state lives in the state store partitioned by row, so
each distinct row reaches the rest of the job exactly once.  Running totals
are a native streaming aggregate per claim, and conflicting payment ids are
found by one per payment id.
Results are written per micro-batch with ``write_once`` and assembled by a
reader function, so replays, restarts and batch sizes do not change the
final result.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hearthline.functions.text import category
from hearthline.operators.writes import check_insert
from hearthline.streaming.sinks import read_batches, write_once

PAYMENT_SCHEMA = ("payment_id bigint, claim_id bigint, coverage_id bigint, "
                  "amount_paid decimal(19,4), payment_status string")
COLUMNS = ["payment_id", "claim_id", "coverage_id", "amount_paid", "payment_status"]
VALIDATED_SCHEMA = PAYMENT_SCHEMA + ", status string, reason string"


# Row validation --------------------------------------------------------------

def _local_reason(rows: DataFrame, claims: DataFrame, coverages: DataFrame) -> DataFrame:
    known_claims = claims.select(F.col("claim_id").alias("_claim")).filter("_claim IS NOT NULL").distinct()
    known_covs = coverages.select(F.col("coverage_id").alias("_cov")).filter("_cov IS NOT NULL").distinct()
    joined = (rows.join(known_claims, rows["claim_id"] == known_claims["_claim"], "left")
              .join(known_covs, F.col("coverage_id") == known_covs["_cov"], "left"))
    reason = (F.when(F.col("amount_paid") == 0, "zero_amount")
              .when(F.col("claim_id").isNotNull() & F.col("_claim").isNull(), "unknown_claim")
              .when(F.col("coverage_id").isNotNull() & F.col("_cov").isNull(), "unknown_coverage"))
    return joined.select(*COLUMNS, reason.alias("local_reason"))


REASON_ORDER = ("zero_amount", "unknown_claim", "unknown_coverage", "duplicate_key")


def start_payment_validation(stream: DataFrame, claims: DataFrame, coverages: DataFrame,
                             out_dir: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Route each distinct payment row to accepted or quarantined.

    Reasons, first that applies: zero_amount, unknown_claim,
    unknown_coverage, duplicate_key (another distinct row with the same
    payment id).  Redeliveries are dropped by streaming ``dropDuplicates``.
    A streaming aggregate per payment id counts its distinct rows and keeps
    the one that came first, so a conflict shows as soon as a second row
    arrives, in the same or any later micro-batch, and no batch rescans
    earlier output.  Newly arrived rows are appended under
    ``out_dir/accepted`` or, with their reason, under ``out_dir/quarantine``;
    conflicting rows are appended to the quarantine as duplicate_key.
    """
    rows = stream.dropDuplicates(COLUMNS)
    row = F.struct(*COLUMNS)
    ids = (rows.filter(F.col("payment_id").isNotNull())
           .withColumn("_arrived", F.current_timestamp()).groupBy("payment_id")
           .agg(F.count(F.lit(1)).alias("_rows"), F.min_by(row, "_arrived").alias("_row")))
    # One stream carries both: arrived rows (no count) and the ids they touched.
    tagged = rows.select(row.alias("_row"), F.lit(None).cast("long").alias("_rows")).unionByName(ids.select("_row", "_rows"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        arrived = batch.filter(F.col("_rows").isNull()).select("_row.*")
        repeated = batch.filter(F.col("_rows") > 1).select("_row.*")
        # Of the rows from earlier batches only the first can still count as accepted.
        conflicts = (arrived.join(repeated.select("payment_id"), "payment_id", "left_semi").select(*COLUMNS)
                     .unionByName(repeated).distinct())
        judged = _local_reason(arrived, claims, coverages)
        write_once(judged.filter(F.col("local_reason").isNull()).select(*COLUMNS)
                   .join(repeated.select("payment_id"), "payment_id", "left_anti").select(*COLUMNS),
                   f"{out_dir}/accepted", batch_id)
        write_once(judged.filter(F.col("local_reason").isNotNull())
                   .select(*COLUMNS, F.col("local_reason").alias("reason"))
                   .unionByName(conflicts.withColumn("reason", F.lit("duplicate_key"))),
                   f"{out_dir}/quarantine", batch_id)
        batch.unpersist()

    writer = tagged.writeStream.outputMode("update").foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def payment_validation_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """Final status of every distinct payment row seen by the validation stream.

    A row quarantined for several reasons keeps the first in REASON_ORDER; a
    row accepted on arrival and quarantined later counts as quarantined.
    """
    accepted = read_batches(spark, f"{out_dir}/accepted", PAYMENT_SCHEMA).drop("batch_id").distinct()
    rank = F.array_position(F.array(*[F.lit(r) for r in REASON_ORDER]), F.col("reason"))
    quarantined = (read_batches(spark, f"{out_dir}/quarantine", PAYMENT_SCHEMA + ", reason string")
                   .drop("batch_id").groupBy(*COLUMNS)
                   .agg(F.min_by("reason", rank).alias("reason")))
    still_accepted = accepted.subtract(quarantined.select(*COLUMNS))
    return (still_accepted.select(*COLUMNS, F.lit("accepted").alias("status"),
                                  F.lit(None).cast("string").alias("reason"))
            .unionByName(quarantined.select(*COLUMNS, F.lit("quarantined").alias("status"), "reason")))


STREAM_PAYMENT_VALIDATION_SQL = """
WITH d AS (SELECT DISTINCT * FROM payment),
k AS (SELECT payment_id, count(*) AS n FROM d GROUP BY payment_id),
r AS (SELECT d.*, CASE
        WHEN d.amount_paid = 0 THEN 'zero_amount'
        WHEN d.claim_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM claim_history c WHERE c.claim_id = d.claim_id) THEN 'unknown_claim'
        WHEN d.coverage_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM coverage_options o WHERE o.coverage_id = d.coverage_id) THEN 'unknown_coverage'
        WHEN k.n > 1 THEN 'duplicate_key' END AS reason
      FROM d JOIN k ON k.payment_id = d.payment_id)
SELECT payment_id, claim_id, coverage_id, amount_paid, payment_status,
       CASE WHEN reason IS NULL THEN 'accepted' ELSE 'quarantined' END AS status, reason FROM r
"""


# Running totals per claim ----------------------------------------------------

TOTALS_SCHEMA = ("claim_id bigint, payments bigint, completed_total decimal(38,4), "
                 "pending_total decimal(38,4), zero_amounts bigint")


def start_payment_totals(stream: DataFrame, out_dir: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Keep payout totals per claim; every change is appended under ``out_dir/updates``.

    Distinct rows feed a streaming aggregate per claim (update mode), and so
    does one marker per distinct payment id of the claim.  The aggregate's
    state is a few numbers per claim, however many payments it has.
    """
    status = category("payment_status")
    known = stream.filter(F.col("claim_id").isNotNull())
    markers = (known.filter(F.col("payment_id").isNotNull()).select("claim_id", "payment_id")
               .dropDuplicates(["claim_id", "payment_id"]).select("claim_id", F.lit(1).alias("_payment")))
    totals = (known.dropDuplicates(COLUMNS).unionByName(markers, allowMissingColumns=True)
              .groupBy("claim_id")
              .agg(F.count("_payment").alias("payments"),
                   F.sum(F.when(status == "completed", F.col("amount_paid"))).alias("_completed"),
                   F.sum(F.when(status == "pending", F.col("amount_paid"))).alias("_pending"),
                   F.count(F.when(F.col("amount_paid") == 0, 1)).alias("zero_amounts"))
              .select("claim_id", "payments",
                      F.coalesce("_completed", F.lit(0)).cast("decimal(38,4)").alias("completed_total"),
                      F.coalesce("_pending", F.lit(0)).cast("decimal(38,4)").alias("pending_total"),
                      "zero_amounts"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_once(batch, f"{out_dir}/updates", batch_id)

    writer = totals.writeStream.outputMode("update").foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def payment_totals_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current totals per claim: the latest update of each claim."""
    updates = read_batches(spark, f"{out_dir}/updates", TOTALS_SCHEMA)
    latest = updates.groupBy("claim_id").agg(F.max_by(F.struct(*[c for c in updates.columns
                                                                if c not in ("claim_id", "batch_id")]),
                                                      "batch_id").alias("t"))
    return latest.select("claim_id", "t.payments", "t.completed_total", "t.pending_total", "t.zero_amounts")


STREAM_PAYMENT_TOTALS_BY_CLAIM_SQL = """
WITH d AS (SELECT DISTINCT * FROM payment WHERE claim_id IS NOT NULL)
SELECT claim_id, count(DISTINCT payment_id) AS payments,
  CAST(coalesce(sum(amount_paid) FILTER (WHERE lower(trim(payment_status)) = 'completed'), 0) AS DECIMAL(38,4)) AS completed_total,
  CAST(coalesce(sum(amount_paid) FILTER (WHERE lower(trim(payment_status)) = 'pending'), 0) AS DECIMAL(38,4)) AS pending_total,
  count(*) FILTER (WHERE amount_paid = 0) AS zero_amounts
FROM d GROUP BY claim_id
"""


# Guarded insert per micro-batch ----------------------------------------------

INSERT_REPORT_SCHEMA = "outcome string, rows bigint, failed_rules string"
#: Accepted payments lie in folders of so many payment ids.
RANGE_IDS = 1_000_000


def _with_key_range(payments: DataFrame) -> DataFrame:
    return payments.withColumn("key_range", F.expr(f"payment_id div {RANGE_IDS}"))


def accepted_alongside(batch: DataFrame, out_dir: str, batch_id: int) -> DataFrame:
    """Payments accepted before this batch, read only from the key ranges that its payment ids fall in."""
    touched = _with_key_range(batch).select("key_range").dropna().distinct().collect()  # one row per million ids
    stored = read_batches(batch.sparkSession, f"{out_dir}/accepted", PAYMENT_SCHEMA + ", key_range bigint", before=batch_id)
    return stored.filter(F.col("key_range").isin([r.key_range for r in touched])).select(*COLUMNS)


def start_guarded_payment_insert(stream: DataFrame, claims: DataFrame, coverages: DataFrame,
                                 out_dir: str, checkpoint: str,
                                 available_now: bool = True) -> StreamingQuery:
    """The all-or-nothing payment insert applied to every micro-batch.

    An accepted batch is written under ``out_dir/accepted``; a refused one
    goes whole to ``out_dir/quarantine``.  Each batch's outcome is recorded
    under ``out_dir/report``.  Key checks compare with the accepted batches
    written before this one, never with this batch's own earlier attempt.
    Accepted rows are kept by ranges of payment ids, so that a batch is
    compared with the ranges it touches and not with the whole history.
    """
    spark = stream.sparkSession
    parents = {"claim_history": claims, "coverage_options": coverages}

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        counts = check_insert("payment", batch, accepted_alongside(batch, out_dir, batch_id), parents)
        failing = {r: n for r, n in counts.items() if n > 0}
        if failing:
            write_once(batch, f"{out_dir}/quarantine", batch_id)
        else:
            write_once(_with_key_range(batch).repartition("key_range"), f"{out_dir}/accepted", batch_id, "key_range")
        report = spark.createDataFrame(
            [("rejected" if failing else "accepted", batch.count(), json.dumps(failing, sort_keys=True))],
            INSERT_REPORT_SCHEMA)
        write_once(report, f"{out_dir}/report", batch_id)
        batch.unpersist()

    writer = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def guarded_insert_report(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row per micro-batch: its outcome, row count and failing rules with counts."""
    return read_batches(spark, f"{out_dir}/report", INSERT_REPORT_SCHEMA).select(
        "batch_id", "outcome", "rows", "failed_rules")


# Expected report when the whole payment table arrives as one micro-batch.
STREAM_GUARDED_INSERT_SQL = """
WITH c AS (
  SELECT 'not_null' AS rule, count(*) FILTER (WHERE payment_id IS NULL) AS violations FROM payment
  UNION ALL SELECT 'max_length', count(*) FILTER (WHERE length(rtrim(payment_status)) > 40) FROM payment
  UNION ALL SELECT 'primary_key', count(*) FROM payment
    WHERE payment_id IN (SELECT payment_id FROM payment GROUP BY payment_id HAVING count(*) > 1)
  UNION ALL SELECT 'foreign_key_claim', count(*) FROM payment p WHERE p.claim_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM claim_history c WHERE c.claim_id = p.claim_id)
  UNION ALL SELECT 'foreign_key_coverage', count(*) FROM payment p WHERE p.coverage_id IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM coverage_options o WHERE o.coverage_id = p.coverage_id)
  UNION ALL SELECT 'zero_payment', count(*) FILTER (WHERE amount_paid = 0) FROM payment)
SELECT CAST(0 AS BIGINT) AS batch_id,
       CASE WHEN max(violations) > 0 THEN 'rejected' ELSE 'accepted' END AS outcome,
       (SELECT count(*) FROM payment) AS rows,
       '{' || coalesce(string_agg('"' || rule || '": ' || CAST(violations AS VARCHAR), ', ' ORDER BY rule)
                       FILTER (WHERE violations > 0), '') || '}' AS failed_rules
FROM c
"""
