"""Stored tables may be folders of unsorted part files; deletes and renewals at their edges."""

import datetime as dt
import os

import pytest

from hearthline import jobs
from hearthline.operators.writes import guarded_delete
from hearthline.plans.customers import policy_lapse_by_source, source_efficiency
from hearthline.sources.tables import TABLES
from tests.conftest import data_dir, normalized


@pytest.mark.parametrize("job", ["stream_payment_validation", "stream_payment_totals_by_claim", "stream_guarded_insert",
                                 "stream_claim_cap_alerts", "stream_claims_by_month"])
def test_streams_read_a_folder_like_a_file(spark, scratch, job):
    source = data_dir("sf0.001")
    for name in ("claim_history", "payment", "coverage_options"):
        rows = spark.read.parquet(f"{source}/{name}.parquet")
        rows.repartition(4).write.parquet(os.path.join(scratch, f"{name}.parquet"))
    run = getattr(jobs, job)
    want = normalized(run(spark, source).collect())
    assert want and normalized(run(spark, scratch).collect()) == want


def test_delete_compares_text_keys_loosely(spark, scratch):
    zips = spark.createDataFrame([("02139", 1), ("02140", 2)], "zipcode string, crime_rate int")
    addresses = spark.createDataFrame([(1, "02139 ")], "address_id long, zipcode string")
    children = {name: addresses for name in TABLES}
    asked = lambda z: spark.createDataFrame([(z,)], "zipcode string")
    refused = guarded_delete(spark, "community_environment", zips, asked("02139"), children, f"{scratch}/a").collect()
    assert [tuple(r) for r in refused] == [("02139", 1, "refused")]
    assert guarded_delete(spark, "community_environment", zips, asked("02140 "), children, f"{scratch}/b").first().outcome == "deleted"
    assert [r.zipcode for r in spark.read.parquet(f"{scratch}/b").collect()] == ["02139"]


def test_delete_by_two_columns(spark, scratch):
    rows = spark.createDataFrame([(1, "Piano", 5), (1, "Ring", 6), (2, "Piano", 7)], "house_id long, item_name string, value int")
    keys = spark.createDataFrame([(1, "piano "), (None, "Ring")], "house_id long, item_name string")
    assert guarded_delete(spark, "internal_possession", rows, keys, {}, f"{scratch}/c").count() == 1
    assert sorted(r.value for r in spark.read.parquet(f"{scratch}/c").collect()) == [6, 7]


def test_a_renewal_ends_later(spark):
    day = dt.date
    policies = spark.createDataFrame([(1, 5, 9, day(2022, 1, 1), day(2022, 12, 31)), (2, 5, 9, day(2022, 2, 1), day(2022, 7, 31)),
                                      (3, 6, 9, day(2021, 1, 1), day(2021, 12, 31)), (4, 6, 9, day(2022, 1, 5), day(2023, 1, 4))],
                                     "case_id long, customer_id long, house_id long, start_date date, end_date date")
    customers = spark.createDataFrame([(5, 1), (6, 1)], "customer_id long, customer_source_id long")
    found = policy_lapse_by_source(policies, customers).first()
    assert (found.judged_policies, found.lapsed_policies) == (4, 3)
    sources = spark.createDataFrame([(1, "a"), (2, "b")], "customer_source_id long, source_name string")
    spend = spark.createDataFrame([(1, 30.0), (1, 10.0)], "customer_source_id long, spend double")
    costs = source_efficiency(sources, customers, policies, spend=spend).orderBy("customer_source_id").collect()
    assert [c.spend_per_converted for c in costs] == [20.0, None]
