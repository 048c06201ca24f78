"""Boundary cases of the rules, the computed columns and the two reports.

All rows below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from hearthline.functions.derived import with_age, with_email_address, with_possession_value
from hearthline.plans.reports import customer_source_share, replacement_cost_pivot
from hearthline.sources.tables import TABLES


def table(spark, name, rows):
    return spark.createDataFrame(rows, TABLES[name].schema)


def test_email_lookup(spark):
    customers = spark.createDataFrame([(1,), (2,), (3,)], "customer_id bigint")
    directory = spark.createDataFrame([(2, None), (3, "a" * 45)], "business_entity_id bigint, email_address string")
    got = {r.customer_id: r.email_address for r in with_email_address(customers, directory).collect()}
    assert got == {1: "", 2: "", 3: "a" * 40}
    doubled = directory.unionByName(spark.createDataFrame([(3, "b@example.com")], directory.schema))
    with pytest.raises(PySparkException):
        with_email_address(customers, doubled).collect()


def test_age_in_years_of_8766_hours(spark):
    born = spark.createDataFrame([(1, dt.date(2001, 1, 1)), (2, None)], "customer_id bigint, birth_date date")
    before = with_age(born, dt.datetime(2002, 1, 1, 5, 59, 59)).orderBy("customer_id").collect()
    after = with_age(born, dt.datetime(2002, 1, 1, 6, 0, 0)).orderBy("customer_id").collect()
    assert [r.age for r in before] == [0, None]
    assert [r.age for r in after] == [1, None]
    future = spark.createDataFrame([(1, dt.date(2030, 1, 1))], "customer_id bigint, birth_date date")
    assert with_age(future, dt.datetime(2024, 6, 30, 12)).first().age == -5


def test_possession_value_defaults_to_zero(spark):
    houses = table(spark, "house_info", [(h,) + (None,) * 11 for h in (1, 2, 3)])
    items = table(spark, "internal_possession", [(2, "a", None), (3, "a", Decimal("1.5")), (3, "a", Decimal("1.5"))])
    got = {r.house_id: r.internal_possession_value for r in with_possession_value(houses, items).collect()}
    assert got == {1: Decimal("0.0000"), 2: Decimal("0.0000"), 3: Decimal("3.0000")}


def test_source_share_groups_by_name_and_counts_all_customers(spark):
    sources = table(spark, "customer_source", [(1, "Photo App Ads"), (2, "photo app ads "), (3, "Radio")])
    customers = spark.createDataFrame([(1, 1), (2, 2), (3, None)], "customer_id bigint, customer_source_id bigint")
    rows = customer_source_share(customers, sources).collect()
    assert len(rows) == 1
    assert rows[0].source_name == "Photo App Ads" and rows[0].customer_count == 2
    assert rows[0].Percentage == pytest.approx(200 / 3)
    empty = spark.createDataFrame([], "customer_id bigint, customer_source_id bigint")
    assert customer_source_share(empty, sources).count() == 0


def test_replacement_cost_cells(spark):
    def house(i, year, level, cost):
        return (i, year, None, None, None, None if cost is None else Decimal(cost), None, None, level,
                None, None, None)
    houses = table(spark, "house_info", [
        house(1, 2000, 1, "1"), house(2, 2000, 1, "2"), house(3, 2000, 1, "2"),
        house(4, 2000, 2, "0.01"), house(5, 2000, 2, "0.02"), house(6, 2001, 9, "5"),
        house(7, 2000, 3, "-0.005"), house(8, 2000, 4, "-1.235"), house(9, None, 5, None)])
    got = {r.build_year: (r["1"], r["2"], r["3"], r["4"], r["5"]) for r in replacement_cost_pivot(houses).collect()}
    assert got[2000] == ("1.67", "0.02", "-0.01", "-1.24", "")
    assert got[2001] == ("", "", "", "", "")
    assert got[None] == ("", "", "", "", "")
