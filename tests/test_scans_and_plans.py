"""Skew-safe joins and ordered scans against plain versions, and plan shape checks.

All rows below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from hearthline import jobs
from hearthline.operators.ordered import interval_islands, previous_row
from hearthline.operators.matching import similar_entries
from hearthline.operators.skew import date_in_range_join, split_hot_join
from hearthline.plans import claims as claim_plans
from hearthline.plans import policies as policy_plans
from hearthline.sources.tables import Tables
from tests.conftest import data_dir


def _claims_and_terms(spark):
    rnd = random.Random(3)
    base = dt.date(2020, 1, 1)
    claims = [(i, 7 if i % 3 else rnd.randint(1, 20), base + dt.timedelta(days=rnd.randint(0, 900)))
              for i in range(1, 600)]
    terms = []
    for c in range(1, 80):
        start = base + dt.timedelta(days=rnd.randint(0, 800))
        terms.append((c, 7 if c % 2 else rnd.randint(1, 20), start, start + dt.timedelta(days=rnd.randint(0, 400))))
    return (spark.createDataFrame(claims, "claim_id bigint, house_id bigint, claim_date date"),
            spark.createDataFrame(terms, "case_id bigint, house_id bigint, start_date date, end_date date"))


def test_split_hot_join_equals_plain_join(spark):
    claims, terms = _claims_and_terms(spark)
    cond = (F.col("claim_date") >= F.col("start_date")) & (F.col("claim_date") <= F.col("end_date"))
    plain = (claims.alias("c").join(terms.alias("t"), (F.col("c.house_id") == F.col("t.house_id"))
                                    & (F.col("c.claim_date") >= F.col("t.start_date"))
                                    & (F.col("c.claim_date") <= F.col("t.end_date")))
             .select("c.claim_id", "t.case_id"))
    split = split_hot_join(claims, terms, ["house_id"], cond, hot_rows=20).select("claim_id", "case_id")
    assert sorted(plain.collect()) == sorted(split.collect())
    anti_plain = claims.join(plain.select("claim_id").distinct(), "claim_id", "left_anti")
    anti_split = split_hot_join(claims, terms, ["house_id"], cond, how="left_anti", hot_rows=20)
    assert sorted(anti_plain.collect()) == sorted(anti_split.select(*claims.columns).collect())


def test_month_bucketed_range_join_equals_plain_join(spark):
    claims, terms = _claims_and_terms(spark)
    terms = terms.unionByName(spark.createDataFrame(
        [(900, 7, dt.date(2021, 1, 1), dt.date(2020, 1, 1)), (901, 7, None, dt.date(2021, 1, 1))],
        terms.schema))
    plain = (claims.alias("c").join(terms.alias("t"), (F.col("c.house_id") == F.col("t.house_id"))
                                    & (F.col("c.claim_date") >= F.col("t.start_date"))
                                    & (F.col("c.claim_date") <= F.col("t.end_date")))
             .select("c.claim_id", "t.case_id"))
    for hot, bucket in ((20, "year"), (10_000, "year"), (20, "month")):
        bucketed = date_in_range_join(claims, terms, ["house_id"], "claim_date", "start_date", "end_date",
                                      hot_rows=hot, bucket=bucket).select("claim_id", "case_id")
        assert sorted(plain.collect()) == sorted(bucketed.collect())
        anti = date_in_range_join(claims, terms, ["house_id"], "claim_date", "start_date", "end_date",
                                  how="left_anti", hot_rows=hot, bucket=bucket)
        assert sorted(anti.select("claim_id").collect()) == sorted(
            claims.join(plain.select("claim_id").distinct(), "claim_id", "left_anti").select("claim_id").collect())


def test_previous_row_equals_lag(spark):
    claims, _ = _claims_and_terms(spark)
    w = Window.partitionBy("house_id").orderBy("claim_date", "claim_id")
    plain = claims.select("claim_id", F.lag("claim_id").over(w).alias("prev"))
    split = previous_row(claims, ["house_id"], ["claim_date", "claim_id"], "claim_date", "_p").select(
        "claim_id", F.col("_p.claim_id").alias("prev"))
    assert sorted(plain.collect()) == sorted(split.collect())


def test_interval_islands_equal_sequential_merge(spark):
    _, terms = _claims_and_terms(spark)
    got = {r.case_id: r.island for r in interval_islands(terms, ["house_id"], "start_date", "end_date",
                                                          "case_id", 1, "island").collect()}
    expected = {}
    by_house = {}
    for row in sorted(terms.collect(), key=lambda r: (r.house_id, r.start_date, r.case_id)):
        by_house.setdefault(row.house_id, []).append(row)
    for rows in by_house.values():
        island, latest = 0, None
        for r in rows:
            if latest is None or r.start_date > latest + dt.timedelta(days=1):
                island += 1
            latest = r.end_date if latest is None else max(latest, r.end_date)
            expected[r.case_id] = island
    assert got == expected


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_stay_in_the_jvm_without_cartesian_products(spark):
    root = data_dir("sf0.001")
    for job in (jobs.claims_within_policy_term, jobs.policy_overlap, jobs.case_detail, jobs.coverage_pairs,
                jobs.customer_segments, jobs.claim_gap_days, jobs.house_profile, jobs.security_system_effect):
        plan = _plan(job(spark, root))
        for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
            assert bad not in plan, (job.__name__, bad)


def _broadcasts(df) -> list[str]:
    """What was broadcast while df was computed, each with the steps that made it."""
    df.collect()
    lines = _plan(df).split("Initial Plan")[0].splitlines()
    depth = [len(line) - len(line.lstrip(" :+-*")) for line in lines]
    found = []
    for k, line in enumerate(lines):
        if "BroadcastExchange" in line:
            end = next((j for j in range(k + 1, len(lines)) if depth[j] <= depth[k]), len(lines))
            found.append("\n".join(lines[k:end]))
    return found


def test_months_of_terms_are_not_broadcast(spark, scratch):
    spark.createDataFrame([(k, k % 40, dt.date(1990 + k % 30, 1, 1), dt.date(2022, 1, 1)) for k in range(200)],
                          "case_id long, house_id long, start_date date, end_date date").write.parquet(f"{scratch}/terms")
    pairs = policy_plans.policy_overlap(spark.read.parquet(f"{scratch}/terms"))
    assert not [b for b in _broadcasts(pairs) if "Generate" in b]


def test_keys_of_similar_entries_are_not_broadcast(spark):
    nodes = spark.createDataFrame([(k, f"90000{k:04}", "ann lee", "19500101") for k in range(50)],
                                  "node long, ssn string, name string, born string")
    assert not [b for b in _broadcasts(similar_entries(nodes)) if "Generate" in b]


def test_scans_read_only_needed_columns(spark):
    df = jobs.customer_source_share(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<customer_id:bigint,customer_source_id:bigint>" in plan
    t = Tables(spark, data_dir("sf0.001"))
    filtered = claim_plans.claim_gap_days(t.claim_history)
    assert "PushedFilters: [IsNotNull(house_id), IsNotNull(claim_date)]" in _plan(filtered)


def test_hot_key_is_spread_over_tasks(spark):
    """One house holds a third of the claims; after the split join no task holds them all."""
    n = 3000
    claims = spark.createDataFrame(
        [(i, 7 if i % 3 == 0 else 100 + i % 500, dt.date(2020, 1, 1) + dt.timedelta(days=i % 300))
         for i in range(n)], "claim_id bigint, house_id bigint, claim_date date")
    terms = spark.createDataFrame([(c, 7 if c < 5 else 100 + c, dt.date(2019, 1, 1), dt.date(2021, 1, 1))
                                   for c in range(600)],
                                  "case_id bigint, house_id bigint, start_date date, end_date date")
    cond = (F.col("claim_date") >= F.col("start_date")) & (F.col("claim_date") <= F.col("end_date"))
    keys = ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold", "spark.sql.shuffle.partitions")
    saved = {k: spark.conf.get(k) for k in keys}
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    try:
        joined = split_hot_join(claims, terms, ["house_id"], cond, hot_rows=100)
        per_task = joined.filter("house_id = 7").groupBy(F.spark_partition_id().alias("p")).count().collect()
        hot_rows = sum(r["count"] for r in per_task)
        assert hot_rows == (n // 3) * 5
        assert max(r["count"] for r in per_task) < hot_rows / 4
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
