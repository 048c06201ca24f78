"""Unpaid-claim alerts over several batches, with late entries and restarts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from hearthline.sources.tables import FEEDS, Tables
from hearthline.streaming import unpaid
from hearthline.streaming.sinks import table_stream
from tests.conftest import assert_same_rows, data_dir, duck

DAY = dt.date(2024, 1, 1)


def start(spark, scratch, payments, files=None):
    unpaid.start_unpaid_claim_alerts(table_stream(spark, f"{scratch}/in", "journal", files), payments,
                                     f"{scratch}/out", f"{scratch}/checkpoint").awaitTermination()
    return {r.claim_id: (r.due_date - DAY).days if r.paid_date is None else (r.paid_date - DAY).days
            for r in unpaid.unpaid_claims(spark, f"{scratch}/out").collect()}


def test_alerts_come_and_go_with_the_stream(spark, scratch):
    payments = spark.createDataFrame([(10, 1, 5, "Completed"), (10, 1, 5, "Completed"), (20, 2, 5, " completed"), (21, 2, 5, "Denied")],
                                     "payment_id long, claim_id long, amount_paid int, payment_status string")

    def arrive(*entries):
        rows = [(k, DAY + dt.timedelta(days=day), claim, payment, None, None) for k, (day, claim, payment) in enumerate(entries)]
        spark.createDataFrame(rows, FEEDS["journal"]).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        return start(spark, scratch, payments)

    assert arrive((0, 1, None), (5, 2, None), (60, None, None)) == {}
    assert arrive((61, None, None)) == {1: 60}  # due on day 60, without an entry of its own
    assert arrive((80, None, 20), (80, None, 21), (80, 3, None)) == {1: 60, 2: 80}  # paid too late
    assert arrive((50, None, 10)) == {2: 80}  # a payment dated in time withdraws the alert
    assert arrive((2, 3, None)) == {2: 80, 3: 62}  # reported earlier than known before
    assert start(spark, scratch, payments) == {2: 80, 3: 62}
    assert arrive((300, None, None)) == {2: 80, 3: 62}


def test_batches_do_not_matter(spark, scratch):
    root = data_dir("sf0.001")
    tables = Tables(spark, root)
    tables.journal.repartitionByRange(6, F.col("entry_id")).write.parquet(f"{scratch}/in")
    start(spark, scratch, tables.payment, files=1)
    assert_same_rows(unpaid.unpaid_claims(spark, f"{scratch}/out"), unpaid.STREAM_UNPAID_CLAIMS_SQL, duck(root))
