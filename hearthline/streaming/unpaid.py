"""Alerts for reported claims that have no completed payment in time, from the stream of journal entries.

What is known of a claim only ever moves to earlier dates, in whatever order entries arrive: when it was
first reported and first paid. Spark's state store keeps both per claim. A claim that is not due yet waits
in a folder for the month it is due in, and is looked at again when the stream's dates pass that day, so
an alert needs no new entry for the claim, and no batch reads more than the months that fall due in it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hearthline.functions.text import category
from hearthline.streaming.sinks import read_batches, write_once

DAYS_TO_PAY = 60
_CLAIM = "claim_id bigint, report_date date, paid_date date"
_WAITING = f"{_CLAIM}, due_month int"
_LATEST = "latest date"

STREAM_UNPAID_CLAIMS_SQL = f"""
WITH r AS (SELECT claim_id, min(entry_date) AS report_date FROM journal WHERE claim_id IS NOT NULL AND entry_date IS NOT NULL GROUP BY 1),
p AS (SELECT y.claim_id, min(j.entry_date) AS paid_date FROM journal j JOIN payment y ON y.payment_id = j.payment_id
      WHERE lower(trim(y.payment_status)) = 'completed' AND y.amount_paid > 0 GROUP BY 1)
SELECT r.claim_id, r.report_date, r.report_date + {DAYS_TO_PAY} AS due_date, p.paid_date FROM r LEFT JOIN p USING (claim_id)
WHERE r.report_date + {DAYS_TO_PAY} < (SELECT max(entry_date) FROM journal) AND (p.paid_date IS NULL OR p.paid_date > r.report_date + {DAYS_TO_PAY})
"""


def _due(days: int) -> Column:
    return F.date_add("report_date", days)


def _earliest(versions: DataFrame) -> DataFrame:
    """One row per claim from all that was learned of it."""
    return versions.groupBy("claim_id").agg(F.min("report_date").alias("report_date"), F.min("paid_date").alias("paid_date"))


def start_unpaid_claim_alerts(journal: DataFrame, payments: DataFrame, out_dir: str, checkpoint: str, days: int = DAYS_TO_PAY,
                              available_now: bool = True) -> StreamingQuery:
    """Watch journal entries and keep alerts for claims without a completed payment ``days`` after their report.

    A restart goes on from the checkpoint; a batch that runs again writes nothing twice.  Read the alerts
    with ``unpaid_claims``.
    """
    paying = payments.filter((category("payment_status") == "completed") & (F.col("amount_paid") > 0)).select(
        "payment_id", F.col("claim_id").alias("paid_claim")).dropna().distinct()
    dated = journal.filter(F.col("entry_date").isNotNull())
    none = F.lit(None).cast("date")
    reported = dated.filter(F.col("claim_id").isNotNull()).select(
        "claim_id", F.col("entry_date").alias("report_date"), none.alias("paid_date"), none.alias("latest"))
    paid = dated.join(paying, "payment_id").select(
        F.col("paid_claim").alias("claim_id"), none.alias("report_date"), F.col("entry_date").alias("paid_date"), none.alias("latest"))
    today = dated.select(F.lit(None).cast("long").alias("claim_id"), none.alias("report_date"), none.alias("paid_date"),
                         F.col("entry_date").alias("latest"))
    known = reported.union(paid).union(today).groupBy("claim_id").agg(
        F.min("report_date").alias("report_date"), F.min("paid_date").alias("paid_date"), F.max("latest").alias("latest"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        before = read_batches(spark, f"{out_dir}/latest", _LATEST, before=batch_id).agg(F.max("latest")).first()[0]
        now = batch.agg(F.max("latest")).first()[0] or before
        claims = batch.filter(F.col("claim_id").isNotNull() & F.col("report_date").isNotNull()).select("claim_id", "report_date", "paid_date")
        fallen_due = claims.filter(_due(days) < F.lit(now))
        if before is not None and before < now:
            month = F.col("due_month")
            waiting = _earliest(read_batches(spark, f"{out_dir}/waiting", _WAITING, before=batch_id).filter(
                month.between(before.year * 12 + before.month, now.year * 12 + now.month)))
            fallen_due = fallen_due.union(waiting.filter(_due(days).between(F.lit(before), F.date_sub(F.lit(now), 1))))
        write_once(fallen_due, f"{out_dir}/due", batch_id)
        ahead = claims.filter(_due(days) >= F.lit(now)).withColumn("due_month", F.year(_due(days)) * 12 + F.month(_due(days)))
        write_once(ahead, f"{out_dir}/waiting", batch_id, "due_month")
        write_once(spark.createDataFrame([(now,)], _LATEST), f"{out_dir}/latest", batch_id)
        batch.unpersist()

    writer = known.writeStream.outputMode("update").foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def unpaid_claims(spark: SparkSession, out_dir: str, days: int = DAYS_TO_PAY) -> DataFrame:
    """The alerts that stand, one per claim: report, due and payment date (null while unpaid).

    An alert no longer stands once a payment dated in time comes in.
    """
    return _earliest(read_batches(spark, f"{out_dir}/due", _CLAIM)).withColumn("due_date", _due(days)).filter(
        F.col("paid_date").isNull() | (F.col("paid_date") > F.col("due_date"))).select("claim_id", "report_date", "due_date", "paid_date")
