"""Guarded writes, identity assignment, conforming and column alignment.

All rows below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from hearthline.operators import writes
from hearthline.plans import quality
from hearthline.sources import conform, files, identity
from hearthline.sources.tables import TABLES, Tables
from tests.conftest import data_dir


def table(spark, name, rows):
    return spark.createDataFrame(rows, TABLES[name].schema)


def parents(spark):
    return {"claim_history": table(spark, "claim_history", [(1, 1, 1, None), (2, 1, 1, None)]),
            "coverage_options": table(spark, "coverage_options", [(1, "fire")])}


def test_insert_is_all_or_nothing(spark, scratch):
    stored = f"{scratch}/payment"
    table(spark, "payment", [(1, 1, 1, Decimal(5), "Completed")]).write.parquet(stored)
    bad = table(spark, "payment", [(2, 1, 1, Decimal(5), "Pending"), (3, 2, 1, Decimal(7), None),
                                   (4, 2, 1, Decimal(0), None)])
    with pytest.raises(writes.WriteRejected) as refused:
        writes.guarded_insert(spark, "payment", bad, stored, parents(spark))
    assert refused.value.counts["zero_payment"] == 1
    assert "zero_payment=1" in str(refused.value)
    assert spark.read.parquet(stored).count() == 1
    repeat = table(spark, "payment", [(1, 1, 1, Decimal(9), None)])
    with pytest.raises(writes.WriteRejected) as clash:
        writes.guarded_insert(spark, "payment", repeat, stored, parents(spark))
    assert clash.value.counts["primary_key"] == 1
    good = table(spark, "payment", [(2, 1, 1, Decimal(5), "Pending"), (3, 2, None, Decimal(-7), None)])
    report = writes.guarded_insert(spark, "payment", good, stored, parents(spark)).collect()
    assert {r.outcome for r in report} == {"accepted"} and report[0].rows_written == 2
    assert spark.read.parquet(stored).count() == 3


def test_update_checks_changed_rows(spark, scratch):
    stored = f"{scratch}/v1"
    table(spark, "payment", [(1, 1, 1, Decimal(5), "Pending"), (2, 1, 1, Decimal(6), "Pending")]).write.parquet(stored)
    to_zero = spark.createDataFrame([(1, Decimal(0))], "payment_id bigint, amount_paid decimal(19,4)")
    report = {r.rule: r for r in writes.guarded_update(spark, "payment", to_zero, stored, f"{scratch}/v2").collect()}
    assert report["zero_payment"].violations == 1 and report["zero_payment"].outcome == "rejected"
    assert not files.path_exists(spark, f"{scratch}/v2")
    to_null = spark.createDataFrame([(1, None)], "payment_id bigint, amount_paid decimal(19,4)")
    report = writes.guarded_update(spark, "payment", to_null, stored, f"{scratch}/v3").collect()
    assert {r.outcome for r in report} == {"accepted"} and report[0].rows_changed == 1
    after = {r.payment_id: r.amount_paid for r in spark.read.parquet(f"{scratch}/v3").collect()}
    assert after == {1: None, 2: Decimal("6.0000")}
    wrong = spark.createDataFrame([(1, 99, "s" * 60)], "payment_id bigint, claim_id bigint, payment_status string")
    report = {r.rule: r for r in writes.guarded_update(spark, "payment", wrong, stored, f"{scratch}/v5",
                                                       parents(spark)).collect()}
    assert report["foreign_key_claim"].violations == report["max_length"].violations == 1
    assert report["zero_payment"].outcome == "rejected" and not files.path_exists(spark, f"{scratch}/v5")
    with pytest.raises(ValueError, match="claim_history"):
        writes.guarded_update(spark, "payment", wrong, stored, f"{scratch}/v6")
    unknown = spark.createDataFrame([(9, "x"), (2, "y"), (2, "z")], "payment_id bigint, payment_status string")
    report = {r.rule: r.violations for r in
              writes.guarded_update(spark, "payment", unknown, stored, f"{scratch}/v4").collect()}
    assert report["unknown_key"] == 1 and report["duplicate_change_key"] == 2


def test_update_finds_text_keys_in_any_spelling(spark, scratch):
    table(spark, "security_system", [(1, "Alarm ")]).write.parquet(f"{scratch}/v1")
    change = spark.createDataFrame([(1, "alarm")], "house_id bigint, system_type string")
    report = writes.guarded_update(spark, "security_system", change, f"{scratch}/v1", f"{scratch}/v2").collect()
    assert {r.outcome for r in report} == {"accepted"} and report[0].rows_changed == 1
    assert [tuple(r) for r in spark.read.parquet(f"{scratch}/v2").collect()] == [(1, "Alarm ")]


def test_delete_refused_while_referenced(spark, scratch):
    claims = table(spark, "claim_history", [(1, 1, 1, None), (2, 1, 1, None), (3, 1, 1, None)])
    pays = table(spark, "payment", [(10, 1, 1, Decimal(1), None), (11, 1, 1, Decimal(1), None)])
    keys = spark.createDataFrame([(1,), (2,), (2,)], "claim_id bigint")
    got = writes.guarded_delete(spark, "claim_history", claims, keys, {"payment": pays}, f"{scratch}/a").collect()
    assert sorted((r.claim_id, r.blocking_rows, r.outcome) for r in got) == [(1, 2, "refused"), (2, 0, "refused")]
    assert not files.path_exists(spark, f"{scratch}/a")
    keys = spark.createDataFrame([(2,)], "claim_id bigint")
    got = writes.guarded_delete(spark, "claim_history", claims, keys, {"payment": pays}, f"{scratch}/b").collect()
    assert [(r.claim_id, r.outcome) for r in got] == [(2, "deleted")]
    assert sorted(r.claim_id for r in spark.read.parquet(f"{scratch}/b").collect()) == [1, 3]


def test_identity_is_dense_and_independent_of_splitting(spark):
    rows = spark.createDataFrame([(i, dt.date(2020, 1, 1) + dt.timedelta(days=(i * 37) % 11) if i % 5 else None)
                                  for i in range(1, 400)], "claim_id bigint, claim_date date")
    one = {r.claim_id: r.new_id for r in identity.claim_identity(rows.repartition(1)).collect()}
    seven = {r.claim_id: r.new_id for r in identity.claim_identity(rows.repartition(7)).collect()}
    assert one == seven
    assert sorted(one.values()) == list(range(1, 400))
    ordered = sorted(rows.collect(), key=lambda r: (r.claim_date is not None, r.claim_date or dt.date.min, r.claim_id))
    assert [one[r.claim_id] for r in ordered] == list(range(1, 400))
    later = identity.claim_identity(rows, stored_max=1000).agg(F.min("new_id"), F.max("new_id")).first()
    assert tuple(later) == (1001, 1399)


def test_conform_flags_failures(spark):
    raw = spark.createDataFrame(
        [("1", " 7 ", "", "2024-01-31", "01/31/2025", "500", "x"),
         ("2", None, "3", "2024-02-30", "2025-01-31", " ", "100")],
        "case_id string, customer_id string, house_id string, start_date string, end_date string, "
        "deductible_amount string, limit string")
    spec = TABLES["case_portal"]
    got = {r.case_id: r for r in conform.conform_schema(raw, spec).collect()}
    assert got[1].customer_id == 7 and got[1].house_id is None and got[1].end_date is None
    assert got[1].limit is None and got[1].conversion_failed
    assert got[2].start_date is None and got[2].deductible_amount is None and got[2].conversion_failed
    fails = {r.column_name: r.failed_rows for r in conform.conversion_failures(raw, spec).collect()}
    assert fails["end_date"] == 1 and fails["limit"] == 1 and fails["start_date"] == 1 and fails["house_id"] == 0


def test_align_named_and_positional(spark):
    spec = TABLES["coverage_options"]
    named = spark.createDataFrame([("fire", 3)], "COVERAGE_NAME string, Coverage_Id int")
    assert conform.align_columns(named, spec).first().asDict() == {"coverage_id": 3, "coverage_name": "fire"}
    missing = spark.createDataFrame([("fire",)], "coverage_name string")
    assert conform.align_columns(missing, spec).first().coverage_id is None
    with pytest.raises(ValueError):
        conform.align_columns(spark.createDataFrame([(1,)], "colour int"), spec)
    positional = spark.createDataFrame([("flood",)], "_1 string")
    assert conform.align_positional(positional, spec).first().asDict() == {"coverage_id": None,
                                                                           "coverage_name": "flood"}


def test_partition_rewrite_replaces_folder(spark, scratch):
    claims = table(spark, "claim_history", [(1, 1, 1, dt.date(2001, 5, 1)), (2, 1, 1, None),
                                            (3, 2, 1, dt.date(2003, 1, 1))])
    target = f"{scratch}/claims"
    first = files.partition_claims_by_year(claims, target).collect()
    assert sorted((r.claim_year or 0, r.claims) for r in first) == [(0, 1), (2001, 1), (2003, 1)]
    again = files.partition_claims_by_year(claims.filter("claim_id < 3"), target).collect()
    assert sorted((r.claim_year or 0, r.claims) for r in again) == [(0, 1), (2001, 1)]
    pruned = spark.read.parquet(target).filter("claim_year = 2001")
    assert "PartitionFilters: [isnotnull(claim_year" in pruned._jdf.queryExecution().executedPlan().toString()


def test_conform_report_counts_failures(spark, caplog):
    raw = spark.createDataFrame([("1", "x")], "coverage_id string, coverage_name string")
    conformed, failures = conform.conform_and_report(raw, TABLES["coverage_options"])
    assert conformed.first().coverage_id == 1
    assert {r.column_name: r.failed_rows for r in failures.collect()} == {"coverage_id": 0, "coverage_name": 0}
    assert not caplog.records
    conform.conform_and_report(raw.withColumn("coverage_id", F.lit("one")), TABLES["coverage_options"])
    assert "{'coverage_id': 1}" in caplog.text


def test_customer_merge_is_idempotent(spark):
    t = Tables(spark, data_dir("odd"))
    merged = quality.apply_customer_merge(t.customer_info, t.case_portal, t.claim_history)
    assert quality.merge_customer_duplicates(t.customer_info, t.case_portal, t.claim_history).count() > 0
    again = quality.merge_customer_duplicates(merged["customer_info"], merged["case_portal"],
                                              merged["claim_history"])
    assert again.count() == 0
    assert merged["case_portal"].count() == t.case_portal.count()
    assert quality.duplicate_customers(merged["customer_info"]).count() == 0
