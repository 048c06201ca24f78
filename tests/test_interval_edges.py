"""Edge cases of the interval and series analyses.

All rows below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from hearthline.operators.skew import date_in_range_join
from hearthline.plans import claims as cp
from hearthline.plans import policies as pp
from hearthline.sources.tables import TABLES

D = dt.date


def table(spark, name, rows):
    return spark.createDataFrame(rows, TABLES[name].schema)


def case(i, customer, house, start, end):
    return (i, customer, house, start, end, 500, 100000)


def test_renewal_chain_allows_one_day_gap_only(spark):
    cases = table(spark, "case_portal", [
        case(1, 1, 1, D(2020, 1, 1), D(2020, 12, 31)),
        case(2, 1, 1, D(2021, 1, 1), D(2021, 12, 31)),   # starts the day after: continues
        case(3, 1, 1, D(2022, 1, 2), D(2022, 12, 31)),   # two days after: new chain
        case(4, 1, 1, D(2022, 3, 1), D(2022, 4, 1)),     # inside chain 2
        case(5, 1, 1, D(2023, 1, 1), D(2022, 1, 1)),     # ends before it starts: ignored
        case(6, 1, None, D(2020, 1, 1), D(2020, 2, 1))])  # no house: ignored
    got = sorted((r.first_case_id, r.policies, r.chain_start, r.chain_end)
                 for r in pp.renewal_chains(cases).collect())
    assert got == [(1, 2, D(2020, 1, 1), D(2021, 12, 31)), (3, 2, D(2022, 1, 2), D(2022, 12, 31))]


def test_tenure_counts_overlapping_days_once(spark):
    cases = table(spark, "case_portal", [
        case(1, 7, 1, D(2020, 1, 1), D(2020, 1, 10)),
        case(2, 7, 2, D(2020, 1, 5), D(2020, 1, 12)),
        case(3, 7, 2, D(2020, 1, 13), D(2020, 1, 13)),
        case(4, 7, 3, D(2020, 2, 1), D(2020, 1, 1)),
        case(5, 8, None, None, None)])
    got = {r.customer_id: (r.policies, r.houses, r.covered_days) for r in pp.customer_tenure(cases).collect()}
    assert got == {7: (4, 3, 13), 8: (1, 0, 0)}


def test_overlap_on_a_single_shared_day(spark):
    cases = table(spark, "case_portal", [
        case(1, 1, 1, D(2020, 1, 1), D(2020, 3, 31)),
        case(2, 1, 1, D(2020, 3, 31), D(2020, 6, 30)),   # shares one day with 1
        case(3, 1, 1, D(2020, 7, 1), D(2020, 8, 1)),     # touches nothing
        case(4, 1, 1, D(2019, 1, 1), D(2021, 1, 1)),     # covers all of them
        case(5, 2, 1, D(2020, 1, 1), D(2020, 1, 1))])    # same start as 1, one day
    for hot in (1, 1000):
        got = sorted((r.case_id_a, r.case_id_b, r.overlap_days)
                     for r in pp.policy_overlap(cases, hot_rows=hot).collect())
        assert got == [(1, 2, 1), (1, 4, 91), (1, 5, 1), (2, 4, 92), (3, 4, 32), (4, 5, 1)]


def test_monthly_series_fills_gaps_and_handles_no_dates(spark):
    claims = table(spark, "claim_history", [(1, 1, 1, D(2020, 1, 15)), (2, 1, 1, D(2020, 4, 2)),
                                            (3, None, 1, D(2020, 4, 3)), (4, 2, 1, None)])
    got = [(r.month, r.claims, r.houses) for r in cp.claims_monthly_series(claims).orderBy("month").collect()]
    assert got == [(D(2020, 1, 1), 1, 1), (D(2020, 2, 1), 0, 0), (D(2020, 3, 1), 0, 0), (D(2020, 4, 1), 2, 1)]
    undated = table(spark, "claim_history", [(1, 1, 1, None)])
    assert cp.claims_monthly_series(undated).count() == 0


def test_gap_days_same_day_and_order(spark):
    claims = table(spark, "claim_history", [(5, 1, 1, D(2020, 1, 1)), (3, 1, 1, D(2020, 1, 1)),
                                            (9, 1, 1, D(2020, 1, 4)), (1, 2, 1, D(2020, 1, 1))])
    got = {r.claim_id: (r.previous_claim_id, r.gap_days) for r in cp.claim_gap_days(claims).collect()}
    assert got == {3: (None, None), 5: (3, 0), 9: (5, 3), 1: (None, None)}


def test_coverage_pairs_ignore_single_coverage_policies(spark):
    held = table(spark, "case_coverage", [(1, 1), (1, 2), (1, 2), (2, 1), (3, 2), (3, 1), (3, 3)])
    got = {(r.coverage_a, r.coverage_b): (r.policies_both, round(r.support, 6), round(r.lift, 6))
           for r in pp.coverage_pairs(held).collect()}
    assert got == {(1, 2): (2, round(2 / 3, 6), round((2 / 3) / (1.0 * (2 / 3)), 6)),
                   (1, 3): (1, round(1 / 3, 6), round((1 / 3) / (1.0 * (1 / 3)), 6)),
                   (2, 3): (1, round(1 / 3, 6), round((1 / 3) / ((2 / 3) * (1 / 3)), 6))}


def test_uncovered_reasons(spark):
    claims = table(spark, "claim_history", [(1, None, 1, D(2020, 1, 1)), (2, 1, 1, None),
                                            (3, 9, 1, D(2020, 1, 1)), (4, 1, 1, D(2021, 6, 1)),
                                            (5, 1, 1, D(2020, 6, 1))])
    cases = table(spark, "case_portal", [case(1, 1, 1, D(2020, 1, 1), D(2020, 12, 31))])
    got = {r.claim_id: r.reason for r in cp.uncovered_claims(claims, cases, hot_rows=1).collect()}
    assert got == {1: "no_house", 2: "no_date", 3: "no_policy_on_house", 4: "outside_term"}


def test_open_ended_terms_are_not_repeated_beyond_the_data(spark):
    terms = spark.createDataFrame(
        [(1, 7, dt.date(1990, 1, 1), dt.date(9999, 12, 31)), (2, 7, dt.date(2020, 3, 1), dt.date(9999, 12, 31))],
        "case_id long, house_id long, start_date date, end_date date")
    claims = spark.createDataFrame([(5, 7, dt.date(2021, 5, 5)), (6, 7, dt.date(2019, 5, 5)), (8, 7, None)],
                                   "claim_id long, house_id long, claim_date date")
    joined = date_in_range_join(claims, terms, ["house_id"], "claim_date", "start_date", "end_date")
    assert sorted((r.claim_id, r.case_id) for r in joined.collect()) == [(5, 1), (5, 2), (6, 1)]
    assert date_in_range_join(claims.limit(0), terms, ["house_id"], "claim_date", "start_date", "end_date").count() == 0
    assert [(r.case_id_a, r.case_id_b) for r in pp.policy_overlap(terms).collect()] == [(1, 2)]
