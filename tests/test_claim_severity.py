"""Claim severity against a plain calculation."""

from collections import defaultdict

from hearthline import jobs
from tests.conftest import data_dir, duck


def test_claim_severity(spark):
    for folder in ("sf0.001", "odd"):
        payouts = duck(data_dir(folder)).execute("""
            SELECT p.coverage_id, year(c.claim_date), sum(p.amount_paid) FROM (SELECT DISTINCT * FROM payment) p
            LEFT JOIN claim_history c ON c.claim_id = p.claim_id
            WHERE p.claim_id IS NOT NULL AND p.amount_paid IS NOT NULL AND lower(trim(p.payment_status)) = 'completed'
            GROUP BY p.claim_id, p.coverage_id, year(c.claim_date)""").fetchall()
        groups = defaultdict(list)
        for coverage, year, payout in payouts:
            groups[coverage, year].append(payout)
        found = {(r.coverage_id, r.claim_year): r for r in jobs.claim_severity_by_coverage_year(spark, data_dir(folder)).collect()}
        assert found.keys() == groups.keys()
        for key, values in groups.items():
            row = found[key]
            assert (row.claims, row.total_payout) == (len(values), sum(values))
            for q, value in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
                assert value in values
                assert sum(v <= value for v in values) >= (q - 0.01) * len(values)
                assert sum(v < value for v in values) <= (q + 0.01) * len(values)
