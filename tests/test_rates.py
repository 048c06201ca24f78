"""Expected claims balance in every class; the fit equals Newton's method; bundles of two equal the pairs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from hearthline import jobs
from hearthline.functions.derived import house_zip, with_crime_rate
from hearthline.plans import rates
from hearthline.sources.tables import Tables
from tests.conftest import assert_same_rows, data_dir, duck


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_expected_claims_balance_in_every_class(spark, folder, tmp_path):
    root = data_dir(folder)
    t = Tables(spark, root)
    found = rates.expected_claims_by_house(t.as_dict(), str(tmp_path / "factors")).cache()
    assert_same_rows(found.drop("expected_claims"), rates.INSURED_CLAIMS_BY_HOUSE_SQL, duck(root))
    protected = t.security_system.select("house_id", F.lit(True).alias("protected")).distinct()
    houses = with_crime_rate(house_zip(t.house_info, t.address), t.community_environment, "address_zipcode").join(protected, "house_id", "left")
    written = {(r.factor_group, r["class"]) for r in spark.read.parquet(str(tmp_path / "factors")).collect()}
    for group, kind in rates.HOUSE_CLASSES.items():
        classes = found.join(houses.select("house_id", F.expr(kind).alias("class")), "house_id").groupBy("class").agg(
            F.sum(F.col("insured_years") * F.col("expected_claims")), F.sum("claims"), F.sum("insured_years"),
            F.count("expected_claims")).collect()
        for name, expected, claims, years, filled in classes:
            assert ((group, name) in written) == (years > 0)
            assert abs(expected - claims) < 1e-6 * max(1, claims) if years else filled == 0


def test_fit_equals_newton_and_predicts_unseen_houses():
    draw = np.random.default_rng(5)
    a, b = draw.integers(0, 3, 4000), draw.integers(0, 2, 4000)
    exposure = draw.uniform(0.1, 5, 4000)
    events = draw.poisson(exposure * np.array([0.2, 0.5, 1.5])[a] * np.array([1.0, 3.0])[b]).astype(float)
    seen = np.arange(4000) % 5 > 0
    first, second = rates.fit_factors([a[seen].astype(str), b[seen].astype(str)], exposure[seen], events[seen])
    rate = np.array([first[str(k)] for k in range(3)])[a] * np.array([second[str(k)] for k in range(2)])[b]
    x = np.column_stack([a == 0, a == 1, a == 2, b == 1]).astype(float)[seen]
    w = np.log(events[seen].sum() / exposure[seen].sum()) * np.array([1, 1, 1, 0.0])
    for _ in range(50):
        mu = exposure[seen] * np.exp(x @ w)
        w = w + np.linalg.solve(x.T @ (x * mu[:, None]), x.T @ (events[seen] - mu))
    assert np.allclose(np.exp(x @ w), rate[seen], rtol=1e-8)
    mean = events[seen].sum() / exposure[seen].sum()
    error = [((events - exposure * r)[~seen] ** 2).sum() for r in (rate, mean)]
    assert error[0] < 0.8 * error[1]


def test_a_class_without_claims_expects_none():
    fitted = rates.fit_factors([["a", "a", "b", "c"], ["x", "y", "x", "x"]], np.array([1.0, 2, 3, 0]), np.array([2.0, 1, 0, 0]))
    assert fitted[0]["b"] == 0 and "c" not in fitted[0]


def test_bundles_of_two_equal_the_coverage_pairs(spark):
    root = data_dir("sf0.001")
    pairs = {(r.coverage_a, r.coverage_b): (r.policies_both, round(r.lift, 9)) for r in jobs.coverage_pairs(spark, root).collect()}
    found = [r for r in jobs.coverage_bundles(spark, root).collect() if len(r.coverage_ids) == 2]
    assert found and all(pairs[tuple(r.coverage_ids)] == (r.policies, round(r.lift, 9)) for r in found)
