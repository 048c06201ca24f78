"""Streams give the same final result whatever the batch sizes, and survive restarts.

Input files are laid out from the test tables in key order, several per stream.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from hearthline.sources.tables import Tables
from hearthline.streaming import claims as sc
from hearthline.streaming import payments as sp
from hearthline.streaming.sinks import table_stream
from tests.conftest import assert_same_rows, data_dir, duck


def stage(df, folder, key, parts):
    """Write ``df`` as ``parts`` files by ranges of ``key``, in key order, one file per part."""
    lo, hi = df.agg(F.min(key), F.max(key)).first()
    width = (hi - lo) // parts + 1
    bucketed = df.withColumn("_part", F.floor((F.col(key) - F.lit(lo)) / F.lit(width)))
    for i in range(parts):
        (bucketed.filter(F.col("_part") == i).drop("_part").sortWithinPartitions(key).coalesce(1)
         .write.parquet(f"{folder}/part{i:03d}"))


def test_payment_validation_in_several_batches_with_restart(spark, scratch):
    root = data_dir("sf0.001")
    t = Tables(spark, root)
    src = f"{scratch}/src"
    stage(t.payment, f"{src}/a", "payment_id", 3)
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    sp.start_payment_validation(table_stream(spark, f"{src}/a/*", "payment", max_files_per_trigger=1), t.claim_history,
                                t.coverage_options, out, ckpt).awaitTermination()
    # A restart on the same checkpoint with the same files, plus a redelivered copy of every row.
    t.payment.coalesce(1).write.parquet(f"{src}/a/zz_redelivered")
    sp.start_payment_validation(table_stream(spark, f"{src}/a/*", "payment", max_files_per_trigger=1), t.claim_history,
                                t.coverage_options, out, ckpt).awaitTermination()
    assert_same_rows(sp.payment_validation_result(spark, out), sp.STREAM_PAYMENT_VALIDATION_SQL, duck(root))


def test_payment_totals_in_several_batches(spark, scratch):
    root = data_dir("odd")
    t = Tables(spark, root)
    stage(t.payment, f"{scratch}/src", "claim_id", 4)
    out = f"{scratch}/out"
    sp.start_payment_totals(table_stream(spark, f"{scratch}/src/*", "payment", max_files_per_trigger=2),
                            out, f"{scratch}/ckpt").awaitTermination()
    assert_same_rows(sp.payment_totals_result(spark, out), sp.STREAM_PAYMENT_TOTALS_BY_CLAIM_SQL, duck(root))


def test_claim_alerts_once_per_house(spark, scratch):
    root = data_dir("sf0.001")
    t = Tables(spark, root)
    stage(t.claim_history, f"{scratch}/src", "claim_id", 4)
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    sc.start_claim_cap_alerts(table_stream(spark, f"{scratch}/src/*", "claim_history", max_files_per_trigger=1), out, ckpt).awaitTermination()
    t.claim_history.coalesce(1).write.parquet(f"{scratch}/src/zz_again")
    sc.start_claim_cap_alerts(table_stream(spark, f"{scratch}/src/*", "claim_history", max_files_per_trigger=1), out, ckpt).awaitTermination()
    alerts = spark.read.parquet(f"{out}/alerts")
    assert alerts.count() == alerts.select("house_id").distinct().count()
    assert_same_rows(sc.claim_cap_alerts_result(spark, out), sc.STREAM_CLAIM_CAP_ALERTS_SQL, duck(root))


def test_claims_by_month_across_batches_and_a_restart(spark, scratch):
    root = data_dir("odd")
    t = Tables(spark, root)
    lo, hi = t.claim_history.agg(F.min("claim_id"), F.max("claim_id")).first()
    middle = (lo + hi) // 2
    stage(t.claim_history.filter(F.col("claim_id") <= middle), f"{scratch}/src/a", "claim_id", 3)
    out, ckpt = f"{scratch}/out", f"{scratch}/ckpt"
    sc.start_claims_by_month(table_stream(spark, f"{scratch}/src/*/*", "claim_history", max_files_per_trigger=1), out, ckpt).awaitTermination()
    # The stream stops; later claims arrive; it resumes from its checkpoint.
    stage(t.claim_history.filter(F.col("claim_id") > middle), f"{scratch}/src/b", "claim_id", 2)
    sc.start_claims_by_month(table_stream(spark, f"{scratch}/src/*/*", "claim_history", max_files_per_trigger=1), out, ckpt).awaitTermination()
    assert_same_rows(sc.claims_by_month_result(spark, out), sc.STREAM_CLAIMS_BY_MONTH_SQL, duck(root))


def test_guarded_insert_per_batch(spark, scratch):
    root = data_dir("sf0.001")
    t = Tables(spark, root)
    clean = t.payment.filter("amount_paid <> 0 OR amount_paid IS NULL").dropDuplicates(["payment_id"])
    clean = clean.join(t.claim_history.select("claim_id"), "claim_id", "left_semi").filter(
        "coverage_id IN (SELECT coverage_id FROM VALUES (1),(2),(3),(4),(5),(6),(7),(8),(9),(10),(11),(12),(13),(14),(15),(16) AS v(coverage_id))")
    stage(clean, f"{scratch}/src", "payment_id", 2)
    t.payment.filter("amount_paid = 0").coalesce(1).write.parquet(f"{scratch}/src/zz_zero")
    out = f"{scratch}/out"
    sp.start_guarded_payment_insert(table_stream(spark, f"{scratch}/src/*", "payment", max_files_per_trigger=1), t.claim_history,
                                    t.coverage_options, out, f"{scratch}/ckpt").awaitTermination()
    report = sorted(sp.guarded_insert_report(spark, out).collect())
    assert [r.outcome for r in report] == ["accepted", "accepted", "rejected"]
    assert spark.read.parquet(f"{out}/accepted").count() == clean.count()


def test_guarded_insert_compares_with_the_key_ranges_of_a_batch(spark, scratch):
    def payments(*ids):
        return spark.createDataFrame([(i, 1, 1, None, None) for i in ids], sp.PAYMENT_SCHEMA)

    claims, coverages = spark.sql("SELECT 1L AS claim_id"), spark.sql("SELECT 1L AS coverage_id")
    # New ids in three ranges; then an id that is stored, an unused one of its range, and a negative one.
    for i, ids in enumerate([(5, 2_500_000, 7_000_001), (2_500_000,), (2_500_001,), (-5,)]):
        payments(*ids).coalesce(1).write.parquet(f"{scratch}/src/part{i}")
        sp.start_guarded_payment_insert(table_stream(spark, f"{scratch}/src/*", "payment"), claims, coverages,
                                        f"{scratch}/out", f"{scratch}/ckpt").awaitTermination()
    report = sorted(sp.guarded_insert_report(spark, f"{scratch}/out").collect())
    assert [r.outcome for r in report] == ["accepted", "rejected", "accepted", "accepted"]
    assert report[1].failed_rules == '{"primary_key": 1}'
    near = sp.accepted_alongside(payments(2_700_000, None), f"{scratch}/out", 9)
    assert sorted(r.payment_id for r in near.collect()) == [2_500_000, 2_500_001]
    scan = near._jdf.queryExecution().executedPlan().toString()
    assert "key_range" in scan.split("PartitionFilters: [")[1].split("]")[0]
    assert sp.accepted_alongside(payments(None), f"{scratch}/out", 9).count() == 0


def test_conflicting_payment_rows_across_batches(spark, scratch):
    """Made-up payments: a row accepted in the first batch is quarantined when a conflicting
    row with its id arrives later; a zero amount keeps its own reason."""
    from decimal import Decimal
    from hearthline.sources.tables import TABLES
    schema = TABLES["payment"].schema
    claims = spark.createDataFrame([(1, 1, 1, None)], TABLES["claim_history"].schema)
    covs = spark.createDataFrame([(1, "fire")], TABLES["coverage_options"].schema)
    first = [(1, 1, 1, Decimal("5"), "Completed"), (2, 1, 1, Decimal("7"), "Pending"),
             (3, 1, 1, Decimal("0"), None)]
    second = [(1, 1, 1, Decimal("6"), "Completed"), (3, 1, 1, Decimal("1"), None),
              (2, 1, 1, Decimal("7"), "Pending")]
    spark.createDataFrame(first, schema).coalesce(1).write.parquet(f"{scratch}/src/p0")
    spark.createDataFrame(second, schema).coalesce(1).write.parquet(f"{scratch}/src/p1")
    out = f"{scratch}/out"
    sp.start_payment_validation(table_stream(spark, f"{scratch}/src/*", "payment", max_files_per_trigger=1), claims, covs,
                                out, f"{scratch}/ckpt").awaitTermination()
    got = sorted((r.payment_id, str(r.amount_paid), r.status, r.reason)
                 for r in sp.payment_validation_result(spark, out).collect())
    assert got == [(1, "5.0000", "quarantined", "duplicate_key"), (1, "6.0000", "quarantined", "duplicate_key"),
                   (2, "7.0000", "accepted", None),
                   (3, "0.0000", "quarantined", "zero_amount"), (3, "1.0000", "quarantined", "duplicate_key")]
    assert spark.read.parquet(f"{out}/accepted").filter("payment_id = 1").count() == 1
