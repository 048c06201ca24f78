"""Queries without an SQL check still run over the odd tables (nulls, repeats, dangling keys)."""

from __future__ import annotations

import pytest

from hearthline import jobs
from tests.conftest import data_dir

NO_SQL = [jobs.customer_clusters, jobs.household_components, jobs.payout_quantiles_by_coverage,
          jobs.risk_weight_fit, jobs.sample_policies_for_audit,
          jobs.approx_distinct_claimants_by_zip]


@pytest.mark.parametrize("job", NO_SQL, ids=lambda j: j.__name__)
def test_runs_on_odd_rows(spark, job):
    df = job(spark, data_dir("odd"))
    rows = df.collect()
    assert rows, job.__name__
    assert len(df.columns) == len(rows[0])
