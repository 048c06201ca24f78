"""The command-line runner and SQL access to the registered views."""

from __future__ import annotations

from hearthline.__main__ import available, main
from hearthline.sources.tables import Tables
from hearthline.sources.views import REPORT_VIEWS, register_views
from tests.conftest import data_dir


def test_runner_writes_a_query_result(spark, scratch):
    assert "house_risk_score" in available() and "load_dataset" in available()
    out = f"{scratch}/risk"
    main(["house_risk_score", data_dir("sf0.001"), "--out", out])
    written = spark.read.parquet(out)
    assert written.columns == ["house_id", "risk_score"]
    assert written.count() == Tables(spark, data_dir("sf0.001")).house_info.count()


def test_views_answer_sql_in_any_case(spark):
    t = Tables(spark, data_dir("sf0.001"))
    names = register_views(spark, t.as_dict())
    assert set(REPORT_VIEWS) <= set(names)
    ages = spark.sql("SELECT count(*) AS n, count(age) AS aged FROM CUSTOMER_INFO").first()
    assert ages.n == t.customer_info.count() and ages.aged > 0
    valued = spark.sql("SELECT sum(internal_possession_value) AS v FROM House_Info").first().v
    assert valued > 0
    share = spark.sql("SELECT * FROM View_Customer_Source ORDER BY customer_count DESC").first()
    assert share.customer_count > 0
    assert spark.sql("SELECT * FROM view_avg_price_by_year_condition").count() == \
        t.house_info.select("build_year").distinct().count()
