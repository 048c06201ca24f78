"""Page extraction, classifiers, packing, mixing, sharding and vector search."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from hearthline.llm import html_text, mixing, neighbours, packing, quality, shards, toxicity
from tests.llm.conftest import prose


def test_main_text():
    article = "The cat was on the mat and it is there to this day with the dog and the bird."
    page = (f"<title>T</title><nav><a href=/>Home</a></nav><header>Site</header><article><header><h1><a href=x>A &amp; B</a></h1>"
            f"</header><p>{article}<br>Yes.<p>Two\n  lines &lt;b&gt;<div class='reader-comments'><p>{article}</div></article>"
            f"<aside>{article}</aside><form>{article}</form><div class='cookie notice'>{article}</div><script>'</p>'</script>")
    assert html_text.main_text(page) == f"A & B\n{article}\nYes.\nTwo lines <b>"
    assert html_text.main_text(f"<p>{article}<p>Short.<p>Late.<p>Last.<ul><li><a href=/>More</a></ul>") == f"{article}\nShort."
    assert [html_text.main_text(x) for x in (None, "", "<div", "<script>x", "<!-- x", "<a b='")] == [""] * 6


def test_long_menus_without_end_tags():
    article = "The cat was on the mat and it is there to this day with the dog and the bird."
    for item in ("<li>Item", "<li><span>Item", "<li><div><b>Item", "<dt>A<dd>B", "<table><tr><td>A<td>B"):
        assert html_text.main_text(f"<nav><ul>{item * 500}</ul></nav><p>{article}") == article
    blocks = html_text.read_blocks("<ul><li><a href=x>A<li>B<ul><li><a href=x>C</ul>D<li>E</ul>")
    assert [b.linked for b in blocks if b.parts] == [1, 0, 1, 0, 0]


@pytest.mark.parametrize("name", ["content-sidebar-wrap", "no-sidebar", "post with-comments"])
def test_layout_named_after_what_surrounds_an_article(name):
    article = "The cat was on the mat and it is there to this day with the dog and the bird."
    # Made-up reader comment.
    comment = f"<div class=comment>{article} I was there.</div>"
    for tag in ("div", "article"):
        page = f"<div class='{name}'><{tag}><p>{article}<p>{article}<p>Short.</{tag}>{comment}</div><div class=sidebar>{article}</div>"
        assert html_text.main_text(page) == f"{article}\n{article}\nShort."
    assert html_text.main_text(f"<article class='{name}'><p>{article}<p>Short.</article>") == f"{article}\nShort."


def test_common_kinds_of_page():
    article = "The cat was on the mat and it is there to this day with the dog and the bird."
    menu = "<ul><li><a href=/>Home</a><li><a href=/a>About the house</a></ul>"
    # Made-up prose in Russian and Chinese.
    russian = "Кошка сидела на коврике у двери и смотрела на птицу, а собака спала рядом и ничего не слышала до вечера."
    chinese = "猫坐在门边的垫子上看着小鸟，狗在旁边睡觉，直到晚上什么也没有听见。" * 3
    pages = {
        f"<form id=aspnetForm>{menu}<p>{article}<p>{article}</form>": f"{article}\n{article}",
        f"<article><p>{article}<ul><li><a href=a>A source</a><li><a href=b>Another source</a></ul></article>":
            f"{article}\nA source\nAnother source",
        f"<article><section id='related-work'><p>{article}</section><section id=search-methods><h2 id=share>How</h2><p>{article}</article>":
            f"{article}\nHow\n{article}",
        f"<div class='header'>Daily {menu} {article}</div><div id='site-header'>News</div><p>{article}<p>{article}": f"{article}\n{article}",
        f"{menu}<div><p>{russian}<p>{russian}</div>{menu}": f"{russian}\n{russian}",
        f"{menu}<div><p>{chinese}</div>": chinese,
        "<h1>News</h1><p>Rain today.</p>": "News\nRain today.",
        f"<div class=ad>{russian}</div><article><h1>News</h1><p>Rain today.</article>": "News\nRain today.",
    }
    for page, text in pages.items():
        assert html_text.main_text(page) == text


def test_pages_with_odd_rows(spark):
    pages = spark.createDataFrame([(1, None, None, "x"), (2, "u", "<main><p>Hello.</main>", "y")], "page_id long, url string, html string, text string")
    assert [tuple(r) for r in html_text.with_main_text(pages).orderBy("page_id").collect()] == [(1, None, "", 0), (2, "u", "Hello.", 6)]


@pytest.mark.parametrize("module, column, bad", [
    (toxicity, "toxic", lambda k: prose(k, 60) + " blorgish " + prose(k + 1, 60)),
    (quality, "quality", lambda k: " ".join(w + "%%%" for w in prose(k, 90).split()))])
def test_classifiers_on_held_out_documents(spark, module, column, bad):
    # Made-up texts: an invented insult, or symbols after every word.
    rows = [(k, bad(k) if k % 3 == 0 else prose(k, 120), int((k % 3 == 0) == (column == "toxic"))) for k in range(600)]
    documents = spark.createDataFrame([*rows, (1000, None, 0), (1001, "", 0)], f"doc_id long, text string, {column} int")
    model = module.learn(documents, documents.where("doc_id < 600"), held_out=(2, 0))
    add = module.with_toxicity if column == "toxic" else module.with_quality
    found = {r.doc_id: r.score for r in add(documents, model).collect()}
    held = [(label, found[k]) for k, _, label in rows if zlib.crc32(str(k).encode()) % 2 == 0]
    assert np.mean([(score >= 0.5) == label for label, score in held]) > 0.95
    assert found[1000] == found[1001] and 0 <= found[1000] <= 1


def test_plans_hold_every_piece():
    draw = random.Random(5)
    for _ in range(20):
        counts = np.zeros(101, np.int64)
        for _ in range(draw.randrange(40)):
            counts[draw.randrange(1, 100)] += draw.randrange(1, 500)
        runs = packing.plan_sequences(counts, groups=draw.choice([3, 100]), small=draw.choice([1, 10, 99]))
        placed = np.zeros(101, np.int64)
        for run in runs:
            assert sum(run.lengths) + run.room == 100 and run.room >= 0
            for length in run.lengths:
                placed[length] += run.times
        assert (placed == counts).all()


def test_packed_pieces_round_trip(documents, rows):
    folder = os.environ["TOKENIZER_DIR"]
    encode = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json").encode
    pieces = packing.pack(packing.cut_pieces(documents, f"{folder}/byte_bpe_50k.tiktoken", 256, with_ids=True), 256).collect()
    ids = {i: [] for i, *_ in rows}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.piece)):
        assert p.start == len(ids[p.doc_id]) and p.length == len(p.ids) and (p.piece == 0 or p.length == 256)
        ids[p.doc_id] += p.ids
    assert ids == {i: encode(t or "", add_special_tokens=False).ids + [0] for i, t, _ in rows}
    ends = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == ends.get(p.sequence_id, 0)
        ends[p.sequence_id] = p.offset + p.length
    assert max(ends.values()) <= 256


def test_texts_with_a_million_blanks_pack(spark):
    folder = os.environ["TOKENIZER_DIR"]
    encode = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json").encode
    texts = [" " * 2_000_000, "a" + "\n" * 2_000_000 + "b", "ab" * 1_000_000, "short"]
    table = spark.createDataFrame([*enumerate(texts), (None, "no id")], "doc_id long, text string")
    found = packing.pack(packing.cut_pieces(table, f"{folder}/byte_bpe_50k.tiktoken", with_ids=True)).collect()
    for k, text in enumerate(texts):
        pieces = sorted((p for p in found if p.doc_id == k), key=lambda p: p.piece)
        assert [i for p in pieces for i in p.ids] == [*encode(text, add_special_tokens=False).ids, 0]
    assert [p.length for p in found if p.doc_id is None] == [3]
    assert packing.pack(packing.cut_pieces(table.limit(0), f"{folder}/byte_bpe_50k.tiktoken")).count() == 0


def test_mix_meets_its_targets(spark, documents, rows):
    found = mixing.plan_mix(documents, weights=(5, 2, 1)).collect()
    sizes, taken, target = {}, {}, {}
    for r in found:
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.size * r.copies
        target[r.source] = r.target
        assert r.copies <= 2 and 0 <= r.position <= 1
    assert len(found) == len(rows) and abs(sum(target.values()) - 1.5 * sum(sizes.values())) < 1e-6
    for source, words in taken.items():
        assert target[source] <= 2 * sizes[source] + 1e-9
        assert abs(words - target[source]) <= max(r.size for r in found if r.source == source)
    mixed = mixing.mix_documents(documents)
    assert mixed.columns == documents.columns and mixed.count() == sum(r.copies for r in found)
    assert mixing.plan_mix(documents.limit(0)).count() == 0


def test_words_taken_are_counted_along_the_training_order(spark, documents, tmp_path):
    documents.write.parquet(str(tmp_path / "documents.parquet"))
    copies = []
    for r in mixing.plan_mix(documents).collect():
        for k in range(r.copies):
            share, rise = min(1.0, (k * r.source_size + r.start) / r.target), 1 + r.tilt
            time = share if abs(r.tilt) < 1e-9 else (rise - (rise**2 - 4 * r.tilt * share) ** 0.5) / (2 * r.tilt)
            copies.append((round(time, 12), r.doc_id, r.size))
    taken, begins, words = {}, {}, 0
    for _, doc_id, size in sorted(copies):
        begins.setdefault(doc_id, words)
        taken[doc_id] = taken.get(doc_id, 0) + size
        words += size
    found = mixing.source_mix(spark, str(tmp_path)).collect()
    assert len(found) == documents.count()
    assert all((r.taken, r.begins) == (taken.get(r.doc_id, 0), begins.get(r.doc_id)) for r in found)


def test_rows_without_ids_are_mixed_one_by_one(spark, tmp_path):
    rows = [(None, f"{source} {k} word", source) for source in "ab" for k in range(8)] + [(1, "same id", "a"), (1, "other text", "a")]
    spark.createDataFrame(rows, "doc_id long, text string, source string").write.parquet(str(tmp_path / "documents"))
    for table in (spark.createDataFrame(rows, "doc_id long, text string, source string"), spark.read.parquet(str(tmp_path / "documents"))):
        found = [tuple(r) for r in mixing.mix_documents(table, weights=(1.0,), total=2.0).collect()]
        assert sorted(found, key=str) == sorted(rows * 2, key=str)


def test_shards_fit(spark, documents, rows):
    repeated = documents.union(documents.where("doc_id = 5")).union(documents.where("doc_id = 5"))
    found = shards.shard_documents(repeated, 3000).collect()
    shard = {}
    for r in found:
        shard.setdefault(r.shard, []).append(r.n_bytes)
        assert r.shard_bytes >= r.n_bytes
    assert len(found) == len(rows) + 2 and all(sum(s) <= 3000 or len(s) == 1 for s in shard.values())


def test_nearest_vectors(spark):
    draw = np.random.default_rng(2)
    vectors = draw.normal(size=(3000, 16)) + 4 * draw.normal(size=(20, 16))[draw.integers(0, 20, 3000)]
    vectors[100:160] = vectors[100]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)]
    odd = [(5000, None), (5001, [0.0] * 16), (5002, [None] * 16), (5003, [float("nan")] * 16), (5004, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")
    found = neighbours.nearest(table, table.where("vec_id % 50 = 0"), sample=2000).collect()
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for k in range(0, 3000, 50):
        own = sorted((r for r in found if r.query_id == k), key=lambda r: r["rank"])
        near = units @ units[k]
        near[k] = -2
        hits += len({r.vec_id for r in own} & set(np.argsort(-near)[:5].tolist())) if k not in (100, 150) else 5
        assert [r["rank"] for r in own] == [1, 2, 3, 4, 5] and np.allclose([r.score for r in own], near[[r.vec_id for r in own]])
    assert [r.vec_id for r in sorted((r for r in found if r.query_id == 150), key=lambda r: r["rank"])] == [100, 101, 102, 103, 104]
    assert len({r.query_id for r in found}) == 60 and hits / 300 >= 0.9
    assert neighbours.nearest(table.limit(0), table).count() == 0
