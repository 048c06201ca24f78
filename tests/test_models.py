"""Queries without a fixed SQL answer, checked against brute force or known truth.

Rows below are made up for the tests unless they come from the test tables.
"""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from hearthline import jobs
from hearthline.operators.cluster import customer_clusters
from hearthline.operators.fit import NotIdentifiable, least_squares
from hearthline.operators.graph import hub_components
from hearthline.plans import houses, payments, policies
from hearthline.sources.tables import Tables
from tests.conftest import data_dir, duck


def _union_find(members, links):
    parent = {m: m for m in members}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_hub = {}
    for m, h in links:
        if m in parent:
            by_hub.setdefault(h, []).append(m)
    for ms in by_hub.values():
        for m in ms[1:]:
            a, b = find(ms[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for m in members:
        groups.setdefault(find(m), []).append(m)
    return {m: min(g) for g in groups.values() for m in g}


def test_hub_components_match_union_find(spark):
    rnd = random.Random(5)
    members = list(range(1, 300))
    links = [(rnd.randint(1, 320), rnd.randint(1, 150)) for _ in range(260)]
    links += [(m, 999) for m in range(1, 300, 7)]  # one busy hub
    for hot in (5, 100_000):
        got = hub_components(spark.createDataFrame([(m,) for m in members], "member bigint"),
                             spark.createDataFrame(links, "member bigint, hub bigint"), hot_rows=hot)
        assert {r.member: r.component for r in got.collect()} == _union_find(members, links)


def test_household_components_on_tables(spark):
    root = data_dir("sf0.001")
    con = duck(root)
    members = [r[0] for r in con.execute("SELECT DISTINCT customer_id FROM customer_info").fetchall()]
    links = [(c, ("a", a)) for c, a in con.execute(
        "SELECT customer_id, address_id FROM customer_info WHERE address_id IS NOT NULL").fetchall()]
    links += [(c, ("h", h)) for c, h in con.execute(
        "SELECT customer_id, house_id FROM case_portal WHERE customer_id IS NOT NULL AND house_id IS NOT NULL "
        "UNION ALL SELECT customer_id, house_id FROM claim_history "
        "WHERE customer_id IS NOT NULL AND house_id IS NOT NULL").fetchall()]
    got = {r.customer_id: r.component_id for r in jobs.household_components(spark, root).collect()}
    assert got == _union_find(members, links)


def test_least_squares_recovers_known_weights(spark):
    rnd = np.random.default_rng(1)
    x = rnd.normal(size=(500, 3))
    y = 2.0 + x @ np.array([1.5, -3.0, 0.25])
    df = spark.createDataFrame([(*map(float, r), float(t)) for r, t in zip(x, y)], "a double, b double, c double, y double")
    w = least_squares(df, ["a", "b", "c"], "y")
    assert w["intercept"] == pytest.approx(2.0) and w["b"] == pytest.approx(-3.0)
    with pytest.raises(NotIdentifiable):
        least_squares(df.withColumn("d", F.col("a") * 2), ["a", "b", "d"], "y")


def test_risk_weight_fit_matches_numpy(spark):
    t = Tables(spark, data_dir("sf0.01"))
    feats = houses.house_features(t.house_info, t.address, t.community_environment, t.security_system,
                                  t.claim_history)
    from hearthline.operators.fit import RISK_FEATURES
    rows = feats.select(*RISK_FEATURES, "claim_count").collect()
    x = np.array([[1.0, *r[:-1]] for r in rows])
    y = np.array([r[-1] for r in rows])
    expected = np.linalg.lstsq(x, y, rcond=None)[0]
    got = {r.feature: r.weight for r in jobs.risk_weight_fit(spark, data_dir("sf0.01")).collect()}
    assert [got[n] for n in ["intercept", *RISK_FEATURES]] == pytest.approx(list(expected), rel=1e-6, abs=1e-9)


def test_clusters_separate_distinct_groups(spark):
    people, cases, cover = [], [], []
    for i in range(1, 241):
        young = i <= 120
        born = "1995-01-01" if young else "1950-01-01"
        people.append((i, born, 800 if young else 400, "college" if young else "high school"))
        cases.append((i, i))
        cover.append((i, 1 if young else 2))
    customers = spark.createDataFrame(people, "customer_id bigint, birth_date string, credit_score int, "
                                              "highest_education string").withColumn("birth_date", F.to_date("birth_date"))
    got = customer_clusters(customers, spark.createDataFrame(cases, "case_id bigint, customer_id bigint"),
                            spark.createDataFrame(cover, "case_id bigint, coverage_id bigint"),
                            spark.createDataFrame([(1, "a"), (2, "b")], "coverage_id bigint, coverage_name string"),
                            k=2).collect()
    label = {r.customer_id: r.cluster for r in got}
    assert len({label[i] for i in range(1, 121)}) == 1 and len({label[i] for i in range(121, 241)}) == 1
    assert label[1] != label[240]


def test_approx_claimants_within_tolerance(spark):
    root = data_dir("sf0.01")
    exact = dict(duck(root).execute(
        "SELECT lower(trim(a.zipcode)), count(DISTINCT c.customer_id) FROM claim_history c "
        "JOIN house_info h ON h.house_id = c.house_id JOIN address a ON a.address_id = h.address_id "
        "WHERE a.zipcode IS NOT NULL AND c.customer_id IS NOT NULL GROUP BY 1").fetchall())
    got = {r.zipcode: r.claimants for r in jobs.approx_distinct_claimants_by_zip(spark, root).collect()}
    assert set(got) == set(exact)
    for z, n in exact.items():
        assert abs(got[z] - n) <= (3 if n < 60 else 0.05 * n), z


def test_quantiles_are_values_near_the_exact_ranks(spark):
    root = data_dir("sf0.01")
    t = Tables(spark, root)
    got = payments.payout_quantiles_by_coverage(t.payment).collect()
    values = {}
    for r in t.payment.distinct().filter("amount_paid IS NOT NULL").collect():
        values.setdefault(r.coverage_id, []).append(r.amount_paid)
    for row in got:
        vals = sorted(values[row.coverage_id])
        n = len(vals)
        assert row.payments == n and row.p50 <= row.p90 <= row.p99
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert v in vals
            lo, hi = vals.index(v), n - 1 - vals[::-1].index(v)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_audit_sample_is_reproducible_and_balanced(spark):
    t = Tables(spark, data_dir("sf0.1"))
    one = policies.sample_policies_for_audit(t.case_coverage)
    two = policies.sample_policies_for_audit(t.case_coverage.repartition(5))
    assert sorted(one.collect()) == sorted(two.collect())
    pairs = t.case_coverage.select("case_id", "coverage_id").distinct()
    sizes = {r.coverage_id: r["count"] for r in pairs.groupBy("coverage_id").count().collect()}
    kept = {r.coverage_id: r["count"] for r in one.groupBy("coverage_id").count().collect()}
    assert one.join(pairs, ["case_id", "coverage_id"], "left_anti").count() == 0
    for cov, n in sizes.items():
        assert abs(kept.get(cov, 0) - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 2
