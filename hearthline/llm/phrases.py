"""Phrases whose words stand together more often than apart, for each language.

Two passes over the texts. The first keeps Misra-Gries summaries of all runs of words, one for each
partition of their hashes. A summary's capacity exceeds the partition's mass divided by the threshold,
so every run that reaches the threshold survives; what survives goes into a bit map of fixed size. The
second pass counts, exactly and by their text, the runs that the bit map knows. The bit map only spares
the second pass from carrying rare runs: the fuller it is, the more are carried, and dropped after counting.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearthline.llm.tables import read_table, settle, shuffles_removed
from hearthline.llm.words import chunks, mix

BREAKS = ".,;:!?\n\x0b\x0c\r"
_MARK = b"\xff"  # in no UTF-8 text
_FOLD = bytes(255 if chr(c) in BREAKS else 32 if c == 9 else c + 32 if 65 <= c <= 90 else c for c in range(256))
#: Characters whose runs are packed at once; working memory is about 60 bytes for each. More of them leave fewer packs.
CHUNK_CHARS = 2_500_000
#: Characters whose runs are counted by their text at once. Spark adds up the counts of a task, so few will do.
COUNT_CHARS = 1_000_000
#: log2 of the bits of the bit map: 32 MB, whatever the size of the corpus.
MAP_BITS = 28
#: Runs of words that one hash partition is meant to take in.
PARTITION_MASS = 1 << 24
#: Hashes in a pack, at 8 bytes each. Python takes in 10,000 packs at a time, 40 MB.
_ENTRIES = 512
_ODD = np.uint32(0x9E3779B1)


def tokens(texts: list[str]) -> list[bytes]:
    """The words of all texts, A-Z in lower case, with a mark wherever a phrase can't go on."""
    line = _MARK.join(["".encode(), *(t.encode("utf-8", "surrogatepass") for t in texts), b""]).translate(_FOLD)
    return line.replace(_MARK, b" \xff ").split()


class _Words:
    """Words of a chunk of texts in one language as numbers (0 for marks) and hashes."""

    def __init__(self, texts: list[str], lang: str):
        self.all = tokens(texts)
        self.ids, distinct = pd.factorize(np.array(self.all, dtype=object))
        seed = zlib.crc32(lang.encode("utf-8", "surrogatepass"))
        self.hashes = np.fromiter((xxhash.xxh64_intdigest(w, seed) for w in distinct), np.uint64, len(distinct))

    def first(self) -> tuple[np.ndarray, np.ndarray]:
        """Where words stand, and the hash of the run of one word that begins there."""
        at = np.flatnonzero(self.ids)
        return at, self.hashes[self.ids[at]]

    def longer(self, at: np.ndarray, code: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The runs that go on for another word: which they are, where they begin, and their hashes."""
        on = np.flatnonzero(self.ids[at + length])
        at = at[on]
        return on, at, mix(code[on] * np.uint64(3) + self.hashes[self.ids[at + length]])


def _by_language(batch: pd.DataFrame, chars: int) -> Iterator[tuple[str, _Words]]:
    for lang, rows in batch.groupby("lang"):
        for part in chunks(list(rows["text"]), chars):
            yield lang, _Words(part, lang)


def _planes(numbers: np.ndarray) -> bytes:
    """32-bit numbers with their bytes sorted by rank, which compresses well if most are small."""
    return np.ascontiguousarray(numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T).tobytes()


def _numbers(planes: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(4, -1).T).view("<u4").ravel()


def entries(codes: np.ndarray, bits: int) -> pd.DataFrame:
    """Counts of equal hashes in small packs: the partition (leading `bits`), the next 32 bits, and the counts."""
    codes, counts = np.unique(codes >> np.uint64(32 - bits), return_counts=True)
    part = codes >> np.uint64(32)
    cut = np.flatnonzero(np.diff(part, prepend=part[:1] + np.uint64(1)))
    cut = np.union1d(cut, np.arange(0, len(codes), _ENTRIES))
    steps = np.diff(codes, prepend=np.uint64(0))
    steps[cut] = codes[cut] & np.uint64(0xFFFFFFFF)
    spans = list(zip(cut.tolist(), [*cut[1:].tolist(), len(codes)]))
    return pd.DataFrame({"part": part[cut].astype(np.int64), "keys": [_planes(steps[a:b]) for a, b in spans],
                         "counts": [_planes(counts[a:b]) for a, b in spans]})


class Summary:
    """A Misra-Gries summary: at most `capacity` counts, each too low by `missed` at most."""

    def __init__(self, capacity: int):
        self.capacity, self.missed = capacity, 0
        self.keys, self.counts = np.empty(0, np.uint32), np.empty(0, np.int64)
        self._waiting: list[tuple[np.ndarray, np.ndarray]] = []
        self._held = 0

    def add(self, keys: np.ndarray, counts: np.ndarray) -> None:
        """Take in the counts of another part of the data, or of its summary."""
        self._waiting.append((keys, counts))
        self._held += len(keys)
        if self._held > self.capacity:
            self.merge()

    def merge(self) -> None:
        keys = np.concatenate([self.keys, *(k for k, _ in self._waiting)])
        counts = np.concatenate([self.counts, *(c for _, c in self._waiting)])
        self._waiting, self._held = [], 0
        order = np.argsort(keys, kind="stable")
        keys, first = np.unique(keys[order], return_index=True)
        counts = np.add.reduceat(counts[order], first) if len(first) else counts
        if len(keys) > self.capacity:
            over = np.partition(counts, -self.capacity - 1)[-self.capacity - 1]
            self.missed += int(over)
            keys, counts = keys[counts > over], counts[counts > over] - over
        self.keys, self.counts = keys, counts


def _places(keys: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The two bits that stand for a key within its partition's section of the bit map."""
    shift = np.uint32(32 - (MAP_BITS - bits))
    return keys >> shift, (keys * _ODD) >> shift


def _section(summary: Summary, threshold: int, bits: int) -> bytes:
    """A partition's section of the bit map, with every key that may reach the threshold."""
    summary.merge()
    section = np.zeros(1 << (MAP_BITS - bits), bool)
    if summary.missed >= threshold:  # more mass than planned for: let all runs through
        section[:] = True
    for places in _places(summary.keys[summary.counts + summary.missed >= threshold], bits):
        section[places] = True
    return np.packbits(section, bitorder="little").tobytes()


def frequent_runs(texts: DataFrame, threshold: int, longest: int, bits: int, capacity: int) -> bytes:
    """The bit map of all runs of words that may occur `threshold` times in a language's texts (lang, text)."""

    def collect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, found in _by_language(batch, CHUNK_CHARS):
                at, code = found.first()
                codes = [code]
                for length in range(1, longest):
                    _, at, code = found.longer(at, code, length)
                    codes.append(code)
                codes = np.concatenate(codes)
                if len(codes):
                    yield entries(codes, bits)

    def survivors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own, summary = None, Summary(capacity)
        for batch in batches:
            for part, keys, counts in batch.itertuples(index=False):
                if part != own:
                    if own is not None:
                        yield pd.DataFrame({"part": [own], "section": [_section(summary, threshold, bits)]})
                    own, summary = part, Summary(capacity)
                summary.add(np.cumsum(_numbers(keys), dtype=np.uint32), _numbers(counts).astype(np.int64))
        if own is not None:
            yield pd.DataFrame({"part": [own], "section": [_section(summary, threshold, bits)]})

    with shuffles_removed(texts.sparkSession):  # the packs are not needed again, and take more disk than the texts
        packs = texts.mapInPandas(collect, "part long, keys binary, counts binary")
        found = packs.repartition("part").sortWithinPartitions("part").mapInPandas(survivors, "part long, section binary")
        sections = found.collect()  # as large as the bit map
    size = 1 << (MAP_BITS - bits - 3)
    bit_map = bytearray(size << bits)
    for row in sections:
        bit_map[row.part * size : (row.part + 1) * size] = row.section
    return bytes(bit_map)


def run_counts(documents: DataFrame, threshold: int = 30, longest: int = 4) -> DataFrame:
    """Exact counts of all runs of up to `longest` words that occur `threshold` times or more in their language.

    documents has lang (null: `und`) and text (null: empty). Returns lang, phrase (words joined by
    spaces), a, and for each language a row without a phrase whose a is the number of all its words.
    """
    texts = documents.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    gaps = F.length("text") - F.length(F.translate("text", " \t" + BREAKS, ""))
    mass = longest * (texts.agg(F.sum(gaps + 1)).first()[0] or 0)  # no fewer than there are runs
    bits = min(MAP_BITS - 6, max(0, (mass // PARTITION_MASS).bit_length()))
    known = documents.sparkSession.sparkContext.broadcast(
        frequent_runs(texts, threshold, longest, bits, 2 * (mass >> bits) // threshold + 1024))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bit_map = np.frombuffer(known.value, np.uint8)

        def may_be_frequent(code: np.ndarray) -> np.ndarray:
            key = (code >> np.uint64(32 - bits)).astype(np.uint32)
            section = (code >> np.uint64(63 - bits) >> np.uint64(1)) << np.uint64(MAP_BITS - bits)
            hit = np.ones(len(code), bool)
            for place in _places(key, bits):
                place = section + place
                hit &= (bit_map[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
            return np.flatnonzero(hit)

        for batch in batches:
            for lang, found in _by_language(batch, COUNT_CHARS):
                at, code = found.first()
                yield pd.DataFrame({"lang": [lang], "phrase": [None], "a": [len(at)]})
                run, names = found.ids[at], len(found.hashes)
                for length in range(1, longest + 1):
                    if length > 1:
                        on, at, code = found.longer(at, code, length - 1)
                        run = run[on] * names + found.ids[at + length - 1]
                    hit = may_be_frequent(code)
                    if not len(hit):
                        break
                    at, code = at[hit], code[hit]
                    run, distinct = pd.factorize(run[hit])  # numbers runs by their words, not their hashes
                    some = np.empty(len(distinct), np.int64)
                    some[run] = at
                    phrases = [b" ".join(found.all[k : k + length]).decode("utf-8", "surrogatepass") for k in some.tolist()]
                    yield pd.DataFrame({"lang": [lang] * len(phrases), "phrase": phrases, "a": np.bincount(run, minlength=len(distinct))})

    counted = texts.mapInPandas(count, "lang string, phrase string, a long").groupBy("lang", "phrase").agg(F.sum("a").alias("a"))
    return settle(counted.where((F.col("a") >= threshold) | F.col("phrase").isNull()))


def _words_of(phrase: Column, first: Column | int, count: Column | int) -> Column:
    return F.array_join(F.slice(F.split(phrase, " "), first, count), " ")


def collocations(documents: DataFrame, threshold: int = 30, longest: int = 4, covered: int = 80, top: int = 2000) -> DataFrame:
    """Each language's `top` phrases of 2 to `longest` words that occur `threshold` times or more, best first.

    A phrase cut in two scores floor(2000000 * a / (l + r)), where a, l and r count the phrase and its
    parts; its lowest-scoring cut (the earliest of equals) decides. Phrases that lie within a longer
    one that has at least `covered` percent of their occurrences are left out. Equal scores are
    ordered by a (largest first) and phrase. Documents may have null texts (empty) and languages (`und`).
    """
    counts = run_counts(documents, threshold, longest)
    totals = counts.where("phrase IS NULL").select("lang", F.col("a").alias("n"))
    runs = counts.where("phrase IS NOT NULL").withColumn("size", F.size(F.split("phrase", " ")))
    phrases = runs.where("size > 1")
    inner = phrases.where("size > 2").select("lang", "a", "phrase", "size", F.explode(F.expr("sequence(2, size - 1)")).alias("length"))
    inner = inner.select("lang", "a", "phrase", "length", F.explode(F.expr("sequence(1, size - length + 1)")).alias("start"))
    wider = inner.groupBy("lang", _words_of(F.col("phrase"), F.col("start"), F.col("length")).alias("phrase")).agg(F.max("a").alias("wider"))
    kept = phrases.join(wider, ["lang", "phrase"], "left").where(
        F.col("wider").isNull() | (F.col("wider").cast("decimal(38,0)") * 100 < F.col("a").cast("decimal(20,0)") * covered))
    cuts = kept.select("lang", "phrase", "a", "size", F.explode(F.expr("sequence(1, size - 1)")).alias("k")).select(
        "lang", "phrase", "a", "k", _words_of(F.col("phrase"), 1, F.col("k")).alias("left"),
        _words_of(F.col("phrase"), F.col("k") + 1, F.col("size")).alias("right"))
    cuts = cuts.join(runs.select("lang", F.col("phrase").alias("left"), F.col("a").alias("l")), ["lang", "left"])
    cuts = cuts.join(runs.select("lang", F.col("phrase").alias("right"), F.col("a").alias("r")), ["lang", "right"])
    score = F.expr("CAST(a AS DECIMAL(20,0)) * 2000000 DIV (CAST(l AS DECIMAL(20,0)) + r)")
    lowest = cuts.withColumn("score", score).groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = lowest.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language in the documents table."""
    return collocations(read_table(spark, data_dir, "documents"))
