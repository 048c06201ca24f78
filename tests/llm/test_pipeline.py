"""All stages from documents to training sequences, on small made-up documents with odd rows."""

from collections import defaultdict

import corpus_pipeline
from hearthline.llm import mixing
from tests.llm.conftest import prose


def test_phases_follow_the_rows(spark, tmp_path):
    rows = spark.range(1000).selectExpr("id AS doc_id").repartition(7).orderBy("doc_id")
    rows.write.parquet(str(tmp_path / "ordered"))
    for table in (spark.read.parquet(str(tmp_path / "ordered")), spark.range(0, 1000, 1, 3).selectExpr("id AS doc_id")):
        assert all(r.phase == r.doc_id * 8 // 1000 for r in mixing.with_phase(table, 8).collect())
    assert mixing.with_phase(table.limit(0), 8).count() == 0


def test_stages_on_odd_rows(spark, tmp_path):
    good = [(k, prose(k, 60), "abc"[k % 3]) for k in range(400)]
    bad = [(1000 + k, "## " + " ".join("$%&" for _ in range(40)) + str(k), "a") for k in range(200)]
    odd = [(None, None, None), (None, prose(900, 50), "b"), (None, prose(901, 50), "c"), (5, prose(5, 60), "c"),
           (2000, "", None), (2001, prose(902, 30_000), None)]
    columns = "doc_id long, text string, source string"
    documents = spark.createDataFrame(good + bad + odd, columns).selectExpr("*", "1 AS size", "'x' AS phase")
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(i, int(i < 1000)) for i, *_ in good + bad]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(str(tmp_path / "labels.parquet"))
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    held = {p.doc_id for p in pieces}
    assert not held & {i for i, *_ in bad} and None in held
    source, heavy, ends = {i: s for i, _, s in good}, defaultdict(list), defaultdict(int)
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == ends[p.sequence_id]
        ends[p.sequence_id] += p.length
        if p.doc_id in source:
            heavy[source[p.doc_id]].append(p.sequence_id)
    assert max(ends.values()) <= 2048 and sorted(ends) == list(range(len(ends)))
    phases = [p.phase for p in sorted(pieces, key=lambda p: p.sequence_id)]
    assert phases == sorted(phases) and set(phases) == set(range(8))
    middle = {s: sum(ids) / len(ids) for s, ids in heavy.items()}
    assert middle["a"] > middle["c"]  # heavy sources come late


def test_stages_on_an_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, source string")
    for stage in (corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_copies, corpus_pipeline.mix_sources,
                  corpus_pipeline.pack_sequences):
        assert stage(spark, empty, "").count() == 0
