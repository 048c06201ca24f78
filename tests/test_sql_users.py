"""What SQL users can do: call the look-up functions, and compare text loosely."""

from __future__ import annotations

import datetime as dt

import pytest

from hearthline.functions.derived import with_age
from hearthline.sources import views
from hearthline.sources.tables import Tables
from tests.conftest import data_dir


@pytest.fixture
def sql(spark):
    tables = Tables(spark, data_dir("odd"))
    views.register_views(spark, tables.as_dict())
    views.register_lookup_functions(spark, tables.email_directory)
    return spark.sql


def test_functions_take_names_in_any_case_and_unknown_ids(sql):
    row = sql("""SELECT ADD_EMAIL(-1), add_email(NULL), add_age(-1), Add_Age(NULL), total_possession_value(-1),
                 TOTAL_POSSESSION_VALUE(NULL), checkcrime('nowhere'), CheckCrime(NULL), House_Claim_Check(-1),
                 house_claim_check(NULL)""").first()
    assert [None if v is None else str(v) for v in row] == ["", "", None, None, "0.0000", "0.0000", None, None, "0", "0"]


def test_functions_in_filters_and_groups(sql):
    counts = sql("SELECT house_id, count(*) AS n FROM claim_history WHERE house_id IS NOT NULL GROUP BY house_id").collect()
    busy = {r.house_id for r in counts if r.n > 5}
    found = sql("SELECT DISTINCT house_id FROM claim_history WHERE house_claim_check(house_id) > 5").collect()
    assert {r.house_id for r in found} == busy and busy


def test_two_addresses_for_one_customer_are_an_error(spark, sql):
    views.register_lookup_functions(spark, spark.createDataFrame([(1, "a"), (1, "b"), (2, "c" * 50)], "business_entity_id long, email_address string"))
    assert sql("SELECT add_email(2)").first()[0] == "c" * 40
    with pytest.raises(Exception, match="several directory entries"):
        sql("SELECT add_email(1)").first()


def test_text_compares_without_case_and_trailing_blanks(spark):
    tables = Tables(spark, data_dir("sf0.001")).as_dict()
    names = ["Boston ", "BOSTON", " boston", "", "  ", None, "É", "é ", "e", "ΣΑΣ", "σας"]
    tables["address"] = spark.createDataFrame([(k, c) for k, c in enumerate(names)], "address_id long, city string").selectExpr(
        "address_id", "'' AS address_line1", "'' AS address_line2", "city", "'' AS state", "'02101 ' AS zipcode")
    tables["community_environment"] = spark.createDataFrame([("02101", 9)], "zipcode string, crime_rate int").selectExpr(
        "*", "1 AS population", "1 AS earthquake_rate", "1 AS fire_rate", "1 AS flood_freq")
    views.register_views(spark, tables)
    groups = spark.sql("SELECT collect_list(address_id) AS ids FROM address GROUP BY city").collect()
    assert sorted(sorted(r.ids) for r in groups) == [[0, 1], [2], [3, 4], [5], [6, 7], [8], [9, 10]]
    assert {r.city for r in spark.sql("SELECT city FROM address WHERE city = 'boston'").collect()} == {"Boston ", "BOSTON"}
    assert spark.sql("SELECT a.address_id FROM address a JOIN community_environment USING (zipcode)").count() == len(names)


def test_age_as_of_now(spark):
    born = dt.date.today() - dt.timedelta(days=20 * 366)
    row = with_age(spark.createDataFrame([(born,)], "birth_date date"), as_of=None).first()
    assert row.age == 20
