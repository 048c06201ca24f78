"""Phrase mining against plain counting."""

import os
import random
import re
import time
from collections import Counter

import numpy as np

from hearthline.llm import phrases


def plain(rows, threshold, top):
    """The same result by counting every run of words."""
    counts, words = {}, Counter()
    for lang, text in rows:
        own = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang or "und"] += len(found)
            for size in range(1, 5):
                own.update(tuple(found[k : k + size]) for k in range(len(found) - size + 1))
    out = []
    for lang, own in counts.items():
        known = {p: a for p, a in own.items() if len(p) > 1 and a >= threshold}
        scored = []
        for p, a in known.items():
            if any(len(q) > len(p) and 100 * b >= 80 * a and any(q[k : k + len(p)] == p for k in range(len(q) - len(p) + 1))
                   for q, b in known.items()):
                continue
            score, k = min((2000000 * a // (own[p[:k]] + own[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -a, " ".join(p).encode(), own[p[:k]], own[p[k:]]))
        out += [(lang, rank, p.decode(), -a, left, right, words[lang], -score)
                for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:top], 1)]
    return sorted(out)


def made_up(seed, n):
    """Made-up texts of few words, with breaks, odd blanks, accents and set phrases."""
    draw = random.Random(seed)
    words = ["the", "The", "cat", "sat", "é", "Éa", "new york", "new york city", "x\x00y", "a b", "on", "it"]
    gaps = [" "] * 20 + ["\t", "  ", ". ", ",", "!\n", "\r\n", "\x1f"]
    return "".join(draw.choice(words) + draw.choice(gaps) for _ in range(n))


def test_phrases_equal_plain_counts(spark, monkeypatch):
    monkeypatch.setattr(phrases, "PARTITION_MASS", 4000)
    rows = [(draw, made_up(k, 40 * k)) for k, draw in enumerate(["en", "de", None, "und", "en"] * 5)]
    rows += [("en", None), ("en", ""), ("fr", " \t\n"), (None, "one"), ("en", "again " * 5000), ("en", rows[9][1]), ("en", rows[9][1])]
    table = spark.createDataFrame([(*row, 1, "x") for row in rows], "lang string, text string, a int, phrase string").repartition(5)
    for threshold, top in ((5, 1000), (30, 7)):
        found = sorted(map(tuple, phrases.collocations(table, threshold=threshold, top=top).collect()))
        assert found == plain(rows, threshold, top) and found
    assert phrases.collocations(table.limit(0)).count() == 0


def test_a_summary_keeps_whatever_is_frequent():
    draw = np.random.default_rng(1)
    keys = np.minimum(draw.zipf(1.3, 60_000), 2**32 - 1).astype(np.uint32)
    true = Counter(keys.tolist())
    summary = phrases.Summary(60_000 // 30 + 1)
    for part in np.array_split(keys, 50):
        summary.add(*np.unique(part, return_counts=True))
    summary.merge()
    held = dict(zip(summary.keys.tolist(), summary.counts.tolist()))
    assert len(held) <= summary.capacity and 0 < summary.missed < 30
    for key, count in true.items():
        assert count - summary.missed <= held.get(key, 0) <= count


def test_packed_counts_round_trip():
    codes = np.random.default_rng(2).integers(0, 2**64, 30_000, dtype=np.uint64)
    packs = phrases.entries(np.concatenate([codes, codes[:500]]), 3)
    keys = np.concatenate([(np.uint64(p) << np.uint64(32)) + np.cumsum(phrases._numbers(k), dtype=np.uint32)
                           for p, k in zip(packs["part"], packs["keys"])])
    assert (keys == np.unique(codes >> np.uint64(29))).all()
    assert sum(phrases._numbers(c).sum() for c in packs["counts"]) == 30_500 and len(set(packs["part"])) == 8


def test_packs_stay_small_enough_to_be_read_by_the_thousands():
    codes = np.random.default_rng(3).integers(0, 2**64, 100_000, dtype=np.uint64)
    packs = phrases.entries(codes, 2)
    assert 10_000 * max(len(k) + len(c) for k, c in zip(packs["keys"], packs["counts"])) < 64_000_000


def test_the_first_pass_leaves_no_shuffle_files(spark):
    def shuffle_files():
        folders = [f.getPath() for f in spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirs()]
        return {name for folder in folders for _, _, names in os.walk(folder) for name in names if name.endswith(".data")}

    texts = spark.createDataFrame([("en", made_up(1, 400))] * 8, "lang string, text string").repartition(4).localCheckpoint()
    before = shuffle_files()
    phrases.frequent_runs(texts, 30, 4, 2, 1000)
    until = time.monotonic() + 10
    while shuffle_files() - before and time.monotonic() < until:  # Spark removes them in the background
        time.sleep(0.1)
    assert not shuffle_files() - before
