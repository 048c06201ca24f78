"""Near-duplicates by b-bit MinHash: documents that share most of their word shingles.

Each distinct set of shingles gets 256 minima. Bands of five full minima name candidates; of every
minimum, two low bits are kept, and counting equal ones (corrected for those equal by chance)
estimates the similarity of candidates. What may reach the threshold is confirmed on the full sets.
Within a bucket, all sets are first compared with its first one; only sets that these links leave
apart are then compared among themselves.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthline.llm.components import connected_components
from hearthline.llm.groups import whole_groups
from hearthline.llm.tables import read_table, settle, with_row_keys
from hearthline.llm.words import characters, chunks, joined, words

MINIMA = 256
#: Minima that a band joins. Sets of similarity 0.8 miss each other in all 51 bands once in 10^8 times.
ROWS = 5
_MULTIPLIERS = np.random.default_rng(7).integers(0, 2**31, MINIMA, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_PAIRS = 0x5555555555555555
_WORDS = 2 * MINIMA // 64


def shingle_sets(texts: list[str], size: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingles of `size` words as sorted 64-bit hashes; a shorter text is one shingle.

    A-Z are lower-cased; words stand between ASCII white space. A text without words has none.
    """
    codes, starts = characters(texts)
    codes = codes + np.uint32(32) * ((codes >= 65) & (codes <= 90))
    (found,), counts = words(codes, starts)
    runs = joined(*(found[k : len(found) - size + 1 + k] for k in range(size))) if len(found) >= size else found
    end = 0
    for count in counts.tolist():
        start, end = end, end + count
        own = runs[start : end - size + 1] if count >= size else joined(*(found[k : k + 1] for k in range(start, end))) if count else found[:0]
        own.sort()
        yield own[np.flatnonzero(np.diff(own, prepend=~own[:1]))]


def minima(sets: list[np.ndarray]) -> np.ndarray:
    """The least value of each non-empty set under each of 256 hash functions, one row for each set."""
    starts = np.cumsum([0, *map(len, sets)])[:-1]
    shingles = np.concatenate(sets).astype(np.uint32)
    out, scratch = np.empty((MINIMA, len(sets)), np.uint32), np.empty_like(shingles)
    for row, multiplier in zip(out, _MULTIPLIERS):
        np.minimum.reduceat(np.multiply(shingles, multiplier, out=scratch), starts, out=row)
    return out.T


def low_bits(least: np.ndarray) -> np.ndarray:
    """Two low bits of each minimum, packed into 64-bit numbers."""
    bits = np.stack([least >> np.uint32(8) & 1, least >> np.uint32(9) & 1], axis=2).astype(np.uint8)
    return np.packbits(bits.reshape(len(least), -1), axis=1, bitorder="little").view(np.int64)


def bands(least: np.ndarray) -> np.ndarray:
    """A 64-bit key for each band of full minima."""
    keys = [joined(np.full(len(least), k, np.uint64), *least[:, k : k + ROWS].T.astype(np.uint64))
            for k in range(0, MINIMA - ROWS + 1, ROWS)]
    return np.stack(keys, axis=1).view(np.int64)


def most_unequal(percent: int) -> int:
    """How many of the 256 pairs of bits may differ if the similarity reaches the threshold (all but once in 10^7 times)."""
    equal = 0.25 + 0.75 * percent / 100
    return int(MINIMA * (1 - equal) + 5.5 * (MINIMA * equal * (1 - equal)) ** 0.5) + 1


def _unequal(a: Column, b: Column) -> Column:
    apart = [F.get(a, F.lit(k)).bitwiseXOR(F.get(b, F.lit(k))) for k in range(_WORDS)]
    return reduce(Column.__add__, [F.bit_count((x.bitwiseOR(F.shiftrightunsigned(x, 1))).bitwiseAND(F.lit(_PAIRS))) for x in apart])


def _signed(texts: pd.Series, size: int) -> pd.DataFrame:
    """For each text: the number of shingles, and, if it has any, a digest of the set, its low bits and its bands."""
    out: list[tuple] = []
    for part in chunks(list(texts)):
        sets = list(shingle_sets(part, size))
        filled = [s for s in sets if len(s)]
        least = minima(filled) if filled else np.empty((0, MINIMA), np.uint32)
        signed = iter(zip(low_bits(least), bands(least)) if filled else ())
        out += [(len(s), hashlib.blake2b(s.tobytes(), digest_size=16).digest(), *next(signed)) if len(s) else (0, None, None, None)
                for s in sets]
    return pd.DataFrame(out, columns=["n", "digest", "bits", "bands"])


def _common(own: np.ndarray, others: list[np.ndarray]) -> np.ndarray:
    """How many members each of the other non-empty sets shares with a non-empty one; all are sorted."""
    together = np.concatenate(others)
    hit = own[np.minimum(np.searchsorted(own, together), len(own) - 1)] == together
    return np.add.reduceat(hit, np.cumsum([0, *map(len, others[:-1])]), dtype=np.int64)


def _alike(own: np.ndarray, others: list[np.ndarray], percent: int) -> np.ndarray:
    """Which of the other sets have at least `percent` of their union with a set in common."""
    both = _common(own, others)
    return 100 * both >= percent * (len(own) + np.fromiter(map(len, others), np.int64, len(others)) - both)


def _with_texts(rows: DataFrame, sets: DataFrame, documents: DataFrame) -> DataFrame:
    """Rows (node, ...) with the text that stands for their set; only texts that they need are passed on."""
    wanted = sets.select("node", "row key").join(rows.select("node").distinct(), "node", "left_semi")
    return rows.join(documents.select("row key", "text").join(wanted, "row key").select("node", "text"), "node")


def confirm(pairs: DataFrame, sets: DataFrame, documents: DataFrame, size: int, percent: int, part: int = 256) -> DataFrame:
    """The pairs (a, b) whose full sets of shingles are similar enough.

    The pairs of each a are dealt to tasks in parts of about `part`, so a text with many partners is
    read once for each part, and a task holds only one text's set beside a batch of rows.
    """
    parts = pairs.groupBy("a").agg(F.ceil(F.count("*") / part).alias("parts"))
    dealt = pairs.join(parts, "a").select("a", F.pmod(F.xxhash64("b"), F.col("parts")).alias("part"), "b")
    rows = dealt.select("a", "part", F.col("b").alias("node")).union(dealt.select("a", "part", "a").distinct())
    rows = _with_texts(rows, sets, documents).select("a", "part", "node", (F.col("node") != F.col("a")).alias("other"), "text")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        own = np.empty(0, np.uint64)
        for batch in batches:
            sets = [s for part in chunks(list(batch["text"])) for s in shingle_sets(part, size)]
            a, node, heads = batch["a"].to_numpy(), batch["node"].to_numpy(), np.flatnonzero(~batch["other"])
            for start, end in zip([0, *heads.tolist()], [*heads.tolist(), len(sets)]):
                if start in heads:
                    own, start = sets[start], start + 1
                if start < end:
                    linked = start + np.flatnonzero(_alike(own, sets[start:end], percent))
                    yield pd.DataFrame({"a": a[linked], "b": node[linked]})

    order = ["a", "part", "other"]
    return rows.repartition("a", "part").sortWithinPartitions(*order).mapInPandas(compare, "a long, b long")


def _in_cells(rows: DataFrame, weight: Column, limit: int, further: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Rows of each bucket (key) in groups (key, x, y) in which every two of them meet.

    Buckets of up to `limit` by weight are one group; larger ones are dealt out over a grid of groups.
    `further` adds the columns that the comparison needs.
    """
    parts = rows.groupBy("key").agg(F.ceil(F.sum(weight) / limit).alias("parts"), (F.min("root") != F.max("root")).alias("open"))
    own = F.pmod(F.xxhash64("node"), F.col("parts"))
    cells = F.transform(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1),
                        lambda other: F.struct(F.least(own, other).alias("x"), F.greatest(own, other).alias("y")))
    dealt = rows.join(parts.where("open"), "key").select("key", "node", "root", own.alias("own"), F.explode(cells).alias("cell"))
    keys = ["key", "x", "y"]
    return further(dealt.select("key", "node", "root", "own", "cell.x", "cell.y")).repartition(*keys).sortWithinPartitions(*keys)


def _close(group: pd.DataFrame, limit: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of positions in a group whose low bits are close and which no links join yet."""
    bits = np.array(group["bits"].tolist(), np.int64).view(np.uint64)
    node, root, own = (group[c].to_numpy() for c in ("node", "root", "own"))
    across = group["x"].iloc[0] != group["y"].iloc[0]
    for k in range(0, len(node), 64):
        at = slice(k, k + 64)
        i, j = np.nonzero((root[at, None] != root) & (node[at, None] < node) & ((own[at, None] != own) | (not across)))
        x = bits[at][i] ^ bits[j]
        near = np.bitwise_count((x | x >> np.uint64(1)) & np.uint64(_PAIRS)).sum(axis=1, dtype=np.int64) <= limit
        yield k + i[near], j[near]


def link_rest(rows: DataFrame, sets: DataFrame, documents: DataFrame, size: int, percent: int) -> DataFrame:
    """Links (a, b) between members of a bucket that earlier links leave apart; rows has key, node and root.

    A first look at the low bits tells which members have a close partner at all. Only their texts
    travel, and pairs are confirmed where they meet, so their number never matters to the shuffle.
    """
    limit = most_unequal(percent)

    def partners(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in whole_groups(batches, ["key", "x", "y"]):
            near = np.zeros(len(group), bool)
            for i, j in _close(group, limit):
                near[i] = near[j] = True
            yield group.loc[near, ["key", "node", "root"]]

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in whole_groups(batches, ["key", "x", "y"]):
            found = [s for part in chunks(list(group["text"])) for s in shingle_sets(part, size)]
            earlier = np.array(group["earlier"].tolist(), np.int64).reshape(len(group), -1)
            node, root = group["node"].to_numpy(), group["root"].to_numpy().copy()
            for i, j in _close(group, limit):
                here = ~(earlier[i] == earlier[j]).any(axis=1)  # else another bucket settles the pair
                i, j = i[here], j[here]
                for one in np.unique(i).tolist():
                    other = j[i == one]
                    other = other[root[other] != root[one]]
                    if len(other):
                        other = other[_alike(found[one], [found[k] for k in other], percent)]
                        root[np.isin(root, root[other])] = root[one]
                        yield pd.DataFrame({"a": node[one], "b": node[other]})

    cells = _in_cells(rows, F.lit(1), 4096, lambda cells: cells.join(sets.select("node", "bits"), "node"))
    near = settle(cells.mapInPandas(partners, "key long, node long, root long").distinct().join(sets.select("node", "n"), "node"))
    earlier = F.expr("slice(bands, 1, CAST(array_position(bands, key) AS INT) - 1)").alias("earlier")
    cells = _in_cells(near, F.col("n") + 100, 1 << 20, lambda cells: _with_texts(
        cells.join(sets.select("node", "bits", "bands"), "node").select(*cells.columns, "bits", earlier), sets, documents))
    return cells.mapInPandas(link, "a long, b long")


def minhash_groups(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Each document's number of distinct shingles and the smallest doc_id that near-duplicates lead to.

    documents has doc_id and text. Sets are linked if `percent` or more of their shingles are common.
    Returns doc_id, n_shingles and component_id. Equal sets are compared as one. Texts without words
    (also null) stand alone. Rows may share a doc_id or have none; a group without ids has a null id.
    """
    keyed = with_row_keys(documents.select("doc_id", "text"))
    sign = F.pandas_udf(lambda texts: _signed(texts, size), "n long, digest binary, bits array<long>, bands array<long>")
    marked = settle(keyed.select("doc_id", "row key", sign("text").alias("set")).select("doc_id", "row key", "set.*"))
    sets = marked.where("n > 0").groupBy("digest").agg(
        F.min("row key").alias("row key"), *(F.first(c).alias(c) for c in ("n", "bits", "bands")))
    sets = settle(sets.withColumn("node", F.monotonically_increasing_id()))

    members = sets.select("node", F.explode("bands").alias("key")).repartition("key")  # counted and joined where they lie
    heads = members.groupBy("key").agg(F.min("node").alias("head"), F.count("*").alias("members")).where("members > 1")
    met = settle(members.join(heads, "key"))
    limit = most_unequal(percent)
    first, other = sets.select(F.col("node").alias("a"), F.col("bits").alias("x")), sets.select(F.col("node").alias("b"), F.col("bits").alias("y"))
    stars = met.where("node <> head").select(F.col("head").alias("a"), F.col("node").alias("b")).distinct()
    stars = settle(stars.join(first, "a").join(other, "b").where(_unequal(F.col("x"), F.col("y")) <= limit).select("a", "b"))
    links = settle(confirm(stars, sets, keyed, size, percent))
    roots = connected_components(links)

    apart = met.where("members > 2").join(roots, "node", "left").select("key", "node", F.coalesce("root", "node").alias("root"))
    rest = settle(link_rest(apart, sets, keyed, size, percent))
    if not rest.isEmpty():
        roots = connected_components(links.union(rest))

    placed = sets.join(roots, "node", "left").select("digest", F.col("row key.doc_id").alias("first"), F.coalesce("root", "node").alias("root"))
    least = placed.groupBy("root").agg(F.min("first").alias("component_id"))
    found = marked.join(placed.join(least, "root").select("digest", "component_id"), "digest", "left")
    return found.select("doc_id", F.col("n").alias("n_shingles"),
                        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the group of near-duplicates it belongs to, by pairs of words, and whether it stays."""
    groups = minhash_groups(read_table(spark, data_dir, "documents"), size=2)
    return groups.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
