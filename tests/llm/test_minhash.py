"""Near-duplicates by shared shingles against comparing all pairs."""

import random
import re

import numpy as np

from hearthline.llm import minhash
from tests.llm.conftest import prose


def plain_set(text, size):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[k : k + size]) for k in range(max(1, len(found) - size + 1))} if found else set()


def plain_groups(rows, size):
    """(number of shingles, smallest linked id) of each document, by comparing all pairs until nothing changes."""
    sets = {i: plain_set(text, size) for i, text in rows}
    near = {i: [j for j, t in sets.items() if s and t and 100 * len(s & t) >= 80 * len(s | t)] for i, s in sets.items()}
    group = {i: i for i in sets}
    while (step := {i: min([group[i], *(group[j] for j in near[i])]) for i in sets}) != group:
        group = step
    return {i: (len(sets[i]), group[i]) for i in sets}


def edited(text, changes, seed):
    """The text with some words replaced by made-up ones."""
    draw, found = random.Random(seed), text.split()
    for k in draw.sample(range(len(found)), changes):
        found[k] = f"new{seed}x{k}"
    return " ".join(found)


def test_groups_equal_comparing_all_pairs(spark, rows, documents):
    for size in (2, 5):
        found = {r.doc_id: (r.n_shingles, r.component_id) for r in minhash.minhash_groups(documents, size).collect()}
        assert found == plain_groups([row[:2] for row in rows], size)
    assert minhash.minhash_groups(documents.limit(0)).count() == 0


def test_dense_group_around_the_threshold(spark):
    # Copies of copies: many pairs lie just below or above the threshold, and some are linked only through others.
    texts = [prose(90, 200)]
    for k in range(1, 150):
        texts.append(edited(texts[random.Random(k).randrange(len(texts))], random.Random(-k).randrange(8, 30), k))
    rows = list(enumerate(texts)) + [(1000, "One"), (1001, "one "), (1002, "one two"), (1003, None), (1004, "\t")]
    table = spark.createDataFrame(rows[::-1], "doc_id long, text string")
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in minhash.minhash_groups(table, 2).collect()}
    want = plain_groups(rows, 2)
    assert found == want and 10 < len({c for _, c in want.values()}) < 140


def test_rows_that_share_an_id_or_have_none(spark):
    a, b = prose(91, 80), prose(92, 80)
    table = spark.createDataFrame([(None, a), (None, edited(a, 2, 1)), (7, a), (7, b), (None, b + " x"), (None, "alone")], "doc_id long, text string")
    found = sorted((tuple(r) for r in minhash.minhash_groups(table, 2).collect()), key=str)
    assert [r[2] for r in found if r[1] > 1] == [7] * 5 and (None, 1, None) in found


def test_low_bits_estimate_similarity():
    draw = np.random.default_rng(3)
    base = draw.integers(0, 2**64, 900, dtype=np.uint64)
    for common in (200, 500, 800):
        pairs = [np.append(base[:common], draw.integers(0, 2**64, 100, dtype=np.uint64)) for _ in range(60)]
        bits = minhash.low_bits(minhash.minima(pairs)).view(np.uint64)
        x = bits[:-1] ^ bits[1:]
        unequal = np.bitwise_count((x | x >> np.uint64(1)) & np.uint64(minhash._PAIRS)).sum(axis=1, dtype=np.int64)
        estimate = ((1 - unequal / 256) - 0.25) / 0.75
        assert abs(estimate.mean() - common / (common + 200)) < 0.02
