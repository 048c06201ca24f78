"""Duplicate searches against brute force."""

import hashlib
import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from hearthline.llm import exact, passages, simhash
from hearthline.llm.components import connected_components
from hearthline.llm.directory import hash_buckets
from tests.llm.conftest import prose


def test_exact_copies(documents, rows):
    groups = defaultdict(list)
    for doc_id, text, _ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    want = {i: (min(ids), len(ids), hashlib.sha256(text.encode()).hexdigest(), i == min(ids))
            for text, ids in groups.items() for i in ids}
    found = exact.look_up(documents.select("doc_id", "text"), exact.text_index(documents, bucket_entries=5)).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.text_sha256, r.kept) for r in found} == want
    assert exact.text_index(documents.limit(0)).count() == 0


def plain_fingerprint(text):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hashes = [xxhash.xxh64_intdigest(" ".join(found[k : k + 4]).encode(), 42) for k in range(max(1, len(found) - 3))]
    return sum(1 << b for b in range(64) if found and 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups(documents, rows):
    prints = {i: plain_fingerprint(text) for i, text, _ in rows}
    group = {i: i for i in prints}
    for _ in prints:
        for i, a in prints.items():
            group[i] = min(group[j] for j, b in prints.items() if (a ^ b).bit_count() <= 4)
    found = simhash.simhash_groups(documents).collect()
    assert {r.doc_id: r.print % 2**64 for r in found} == prints
    assert {r.doc_id: r.component_id for r in found} == group
    assert simhash.simhash_groups(documents.limit(0)).count() == 0


def test_close_fingerprints_in_a_dense_group(spark):
    random = np.random.default_rng(3)
    near = {int(np.bitwise_xor.reduce(np.uint64(1) << random.integers(0, 63, 3, dtype=np.uint64))) for _ in range(400)}
    far = [int(x) for x in random.integers(0, 2**62, 200)]
    prints = np.array(sorted(near | set(far)), np.int64)
    links = simhash.close_links(spark.createDataFrame([(int(p),) for p in prints], "print long"), part=64)
    roots = {r.node: r.root for r in connected_components(links).collect()}
    want = {int(p): int(p) for p in prints}
    for _ in range(6):
        for p in prints:
            close = prints[np.bitwise_count((prints ^ p).view(np.uint64)) <= 4]
            want[int(p)] = min(want[int(q)] for q in close)
    assert {p: roots.get(p, p) for p in want} == want


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(k, k + 1) for k in range(60)] + [(100, 101), (7, 7), (None, 3)], "a long, b long")
    found = {r.node: r.root for r in connected_components(links).collect()}
    assert found == {**dict.fromkeys(range(61), 0), 100: 100, 101: 100}


def test_shared_passages(documents, rows):
    found = {(r.doc_id, r.first_doc_id): r for r in passages.repeated_passages(documents).collect()}
    assert (found[10, 9].start_word, found[10, 9].end_word, found[10, 9].first_start_word) == (0, 80, 100)
    assert {(6, 5), (7, 5), (8, 5), (12, 11)} <= set(found)
    assert found[7, 5].end_word - found[7, 5].start_word == 300 and 0.95 < found[7, 5].similarity < 1
    assert {i for i, _ in found} == {6, 7, 8, 10, 12}
    assert passages.repeated_passages(documents.limit(0)).count() == 0


def test_only_full_buckets_split(spark):
    rows = spark.range(3000).selectExpr("xxhash64(id) as hash", "1L as size").union(
        spark.range(50).selectExpr("7L as hash", "1L as size"))
    found = hash_buckets(rows, 40).collect()
    buckets = defaultdict(list)
    for r in found:
        assert r.prefix == (r.hash % 2**64) >> (64 - r.depth)
        buckets[r.depth, r.prefix].append(r.hash)
    assert len(found) == 3050 and all(len(b) <= 40 or set(b) == {7} for b in buckets.values())
    parents = defaultdict(int)
    for (depth, prefix), members in buckets.items():
        parents[depth - 1, prefix >> 1] += len(members)
    assert all(sum(1 for r in found if (r.hash % 2**64) >> (64 - d) == p) > 40 for d, p in list(parents)[:20] if d > 0)


def test_seeds_of_a_text_do_not_depend_on_its_neighbours(rows):
    texts = [text or "" for _, text, _ in rows]
    seed, owner, at, before = passages.pick_seeds(texts)
    for k, text in enumerate(texts):
        alone = passages.pick_seeds([text])
        assert (alone[0] == seed[owner == k]).all() and (alone[2] == at[owner == k]).all() and (alone[3] == before[owner == k]).all()


def test_passage_whose_parts_come_from_different_documents(spark):
    for seed in (50, 51):
        whole = prose(seed, 90).split()
        texts = [whole[:45], whole[45:], prose(60, 30).split() + whole, whole + prose(61, 30).split()]
        documents = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id long, text string")
        found = [tuple(r)[:5] for r in passages.repeated_passages(documents).collect()]
        assert found == [(3, 0, 90, 2, 30)]


def test_passage_with_differences_whose_parts_come_from_different_documents(spark):
    parts = [prose(seed, 44) for seed in (90, 91, 92)]
    joined = " differs ".join(parts)
    documents = spark.createDataFrame(list(enumerate([*parts, joined, f"{prose(93, 30)} {joined}"])), "doc_id long, text string")
    found = [tuple(r)[:5] for r in passages.repeated_passages(documents).collect()]
    assert found == [(4, 30, 164, 3, 0)]


@pytest.mark.parametrize("seed", range(3))
def test_every_stretch_that_an_earlier_document_holds_is_found(spark, seed):
    """Documents put together from a few sentences, so that parts of each passage turn up in many places."""
    draw = random.Random(seed)
    sentences = [prose(200 + k, draw.randint(4, 45)) for k in range(25)]
    texts = [" ".join(draw.choice([*sentences, prose(draw.random(), 20)]) for _ in range(draw.randint(1, 12))).split()
             for _ in range(60)]
    documents = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id long, text string")
    covered = {(r.doc_id, k) for r in passages.repeated_passages(documents).collect() for k in range(r.start_word, r.end_word)}
    known = set()
    for doc, text in enumerate(texts):
        own = [tuple(text[k : k + 50]) for k in range(len(text) - 49)]
        missed = [(doc, k + j) for k, stretch in enumerate(own) if stretch in known for j in range(50) if (doc, k + j) not in covered]
        assert not missed
        known.update(own)
    assert covered


def test_passage_twice_in_a_document(spark):
    notice = prose(70, 60)
    near = notice.split()
    near[30] = "changed"
    texts = [notice, " ".join([notice, prose(71, 80), notice, prose(72, 80), *near])]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {tuple(r)[:5] for r in passages.repeated_passages(documents).collect()}
    assert found == {(1, 0, 60, 0, 0), (1, 140, 200, 0, 0), (1, 280, 340, 0, 0)}


def test_open_places_of_documents_laid_end_to_end_are_those_of_each_alone():
    draw = random.Random(5)
    names = ("at", "since", "kind", "first_id", "first_at", "previous", "next")
    seeds, lengths = {name: [] for name in names}, []
    for _ in range(40):
        at = sorted(draw.sample(range(300), draw.randint(1, 25)))
        shift = draw.choice([0, 7])
        seed = [(k, max(0, k - draw.randint(0, 31)), draw.randint(0, 3), draw.randint(1, 2), k + shift, max(0, k - 9), k + draw.choice([0, 9]))
                for k in at]
        for name, values in zip(names, zip(*seed)):
            seeds[name].append(list(values))
        lengths.append(at[-1] + draw.randint(14, 120))
    batch, lengths = pa.RecordBatch.from_pydict(seeds), np.array(lengths)
    (_, strip), = passages.strips(batch, lengths, 50)
    together = strip.unsettled()
    total = 0
    for k, length in enumerate(lengths):
        alone = passages.Strip(batch.slice(k, 1), lengths[k : k + 1], 50)
        own = np.flatnonzero(alone.unsettled()) - alone.begins[0]
        begin = strip.begins[k]
        assert own.tolist() == np.flatnonzero(together[begin : begin + length]).tolist()
        total += len(own)
    assert total == together.sum() > 0


def test_stretches_cover_a_text_that_goes_round():
    for period in (1, 2, 7, 30, 49, 60):
        own = np.tile(np.arange(period, dtype=np.int32), 1000 // period)
        stretch, place = passages.pick_stretches(own, np.flatnonzero(passages.open_places(len(own), np.arange(0, len(own) - 4, 8), 50)), 50)
        for one in set(stretch.tolist()):
            at = place[stretch == one]
            assert at[0] < period and (np.diff(at) <= max(50, period)).all() and at[-1] + 50 + max(50, period) > len(own)
        assert len(set(stretch.tolist())) == period


@pytest.mark.parametrize("stage", [corpus_pipeline.drop_exact_copies, corpus_pipeline.drop_near_copies])
def test_one_row_stays_of_rows_that_repeat_their_id(spark, tmp_path, stage):
    a, b, c = (prose(k, 80) for k in (80, 81, 82))
    rows = [(1, a), (1, a), (2, a), (None, a), (None, b), (None, b), (3, c), (None, c)]
    documents = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    documents.write.parquet(str(tmp_path / "documents"))
    for table in (documents, spark.read.parquet(str(tmp_path / "documents"))):
        found = stage(spark, table, "")
        assert found.columns == ["doc_id", "text"]
        assert sorted(map(tuple, found.collect()), key=str) == sorted([(1, a), (None, b), (3, c)], key=str)


def test_copies_are_found_in_their_buckets_only(spark, documents):
    index = exact.text_index(documents, bucket_entries=5)
    assert index.select("depth", "prefix").distinct().count() > 2
    assert exact.look_up(documents, index).where("keep_id IS NULL").count() == 0
    moved = index.withColumn("prefix", F.expr("prefix ^ 1"))
    assert exact.look_up(documents, moved).where("keep_id IS NOT NULL").count() == 0
    named = documents.select("doc_id", "text", F.lit(7).alias("keep_id"), F.lit("x").alias("text_sha256"))
    assert exact.look_up(named, index).columns == ["doc_id", "text", "text_sha256", "keep_id", "group_size", "kept"]
