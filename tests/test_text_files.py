"""Tables from text files: exact values come back, and refused records keep their text."""

from __future__ import annotations

from hearthline.sources.loader import load_dataset
from hearthline.sources.tables import TABLE_ORDER, TABLES, Tables
from hearthline.sources.text_files import load_text_files
from tests.conftest import data_dir


def write(folder, name, text):
    (folder / name).mkdir(parents=True)
    (folder / name / "part-0.csv").write_text(text, newline="")


def test_records_load_or_keep_their_text(spark, tmp_path):
    for name in TABLE_ORDER:
        if name not in ("customer_source", "payment"):
            write(tmp_path / "text", name, "")
    # Made-up records with line breaks, quotes, blanks and faults.
    write(tmp_path / "text", "customer_source",
          '1,"a ""b"", c"\n2,\n3,""\n4,"  x\r\ny\n\nz "\n5\n6,"one","two"\n 7 ,plain\nseven,"q, r"\n,"no id"\n4,"  x\r\ny\n\nz "\n')
    write(tmp_path / "text", "payment", '1,2,3,12.5000,"Completed"\n2,2,3,n/a,"x"\n3,2.5,3,n/a,\n')
    found = {r.table_name: tuple(r)[1:] for r in load_text_files(spark, str(tmp_path / "text"), str(tmp_path / "out")).collect()}
    assert found["customer_source"] == (10, 7, 2, 1) and found["payment"] == (3, 1, 0, 2) and found["address"] == (0, 0, 0, 0)
    tables = Tables(spark, str(tmp_path / "out" / "tables"))
    assert sorted(map(tuple, tables.customer_source.collect()), key=str) == sorted(
        [(1, 'a "b", c'), (2, None), (3, ""), (4, "  x\r\ny\n\nz "), (4, "  x\r\ny\n\nz "), (7, "plain"), (None, "no id")], key=str)
    refused = spark.read.parquet(str(tmp_path / "out" / "refused" / "*"))
    assert {(r.reason, tuple(r.columns or ()), r.record) for r in refused.collect()} == {
        ("malformed", (), "5"), ("malformed", (), '6,"one","two"'), ("unconverted", ("customer_source_id",), 'seven,"q, r"'),
        ("unconverted", ("amount_paid",), "2,2,3,n/a,x"), ("unconverted", ("claim_id", "amount_paid"), "3,2.5,3,n/a,")}


def test_bulk_load_rejects_text_that_does_not_convert(spark, tmp_path):
    tables = Tables(spark, data_dir("sf0.001")).as_dict()
    plain = {r.table_name: r for r in load_dataset(spark, tables, str(tmp_path / "typed")).collect()}
    as_text = {n: t.select(*[t[c].cast("string").alias(c) for c in t.columns]) for n, t in tables.items()}
    bad = spark.createDataFrame([("99999", "1", "x1", "2020-01-01")], ", ".join(f"{c} string" for c in TABLES["claim_history"].columns))
    as_text["claim_history"] = as_text["claim_history"].union(bad)
    loaded = {r.table_name: r for r in load_dataset(spark, as_text, str(tmp_path / "text")).collect()}
    assert loaded["claim_history"].rows_rejected == plain["claim_history"].rows_rejected + 1
    assert all(loaded[n] == plain[n] for n in TABLE_ORDER if n != "claim_history")
    rows = spark.read.parquet(str(tmp_path / "text" / "quarantine" / "claim_history")).where("claim_id = 99999").collect()
    assert [r.rule for r in rows] == ["unconverted_customer_id"]
