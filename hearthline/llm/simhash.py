"""Near-duplicates by SimHash: fingerprints of word shingles, linked where few bits differ.

No pair of close fingerprints is missed. The 64 bits are divided into blocks; fingerprints
that differ in at most `distance` bits agree in at least `blocks - distance` of them, so one
sort for each choice of that many blocks brings every such pair together. Within a sort,
fingerprints are compared 64 at a time on vertically stored bit planes.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearthline.llm.components import connected_components
from hearthline.llm.tables import read_table, settle

_LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
_LANES = np.uint64(0x0101010101010101)
_FULL = np.uint64(0xFFFFFFFFFFFFFFFF)
#: Shingles hashed before their bits are counted.
_CHUNK = 500_000


def _bit_counts(hashes: np.ndarray) -> np.ndarray:
    """How many of the hashes have each bit, from the lowest."""
    counts = np.zeros((8, 8), np.int64)
    for bit in range(8):
        lanes = (hashes >> np.uint64(bit)) & _LANES
        runs = np.add.reduceat(lanes, np.arange(0, len(lanes), 255))
        counts[:, bit] = runs.view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    return counts.ravel()


def fingerprint(text: str | None, shingle: int = 4) -> int:
    """The SimHash of a text as a signed 64-bit number.

    A-Z are lower-cased, words stand between ASCII white space, and each run of `shingle` words,
    joined by spaces, is hashed by XXH64 with seed 42; a shorter text is one run. A bit is 1 if
    over half of the hashes have it. Null and wordless texts give 0.
    """
    found = (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split()
    if not found:
        return 0
    line = b" ".join(found)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    total = max(1, len(found) - shingle + 1)
    ends = ends[-total:]
    counts, digest = np.zeros(64, np.int64), xxhash.xxh64_intdigest
    for k in range(0, total, _CHUNK):
        edges = zip(starts[k : min(k + _CHUNK, total)].tolist(), ends[k : k + _CHUNK].tolist())
        counts += _bit_counts(np.array([digest(line[a:b], 42) for a, b in edges], np.uint64))
    return int(np.packbits(2 * counts > total, bitorder="little").view(np.int64)[0])


def close_pairs(prints: np.ndarray, last: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions (i, j) with i < j <= last[i] whose unsigned 64-bit fingerprints differ in at most `distance` bits.

    Blocks of 64 fingerprints are turned into 64 words, one for each bit. XOR with a fingerprint's
    bit marks the members that differ there; carry-save counters add up all 64 distances at once,
    and a row leaves as soon as its whole block is beyond the distance.
    """
    n = len(prints)
    padded = np.concatenate([prints, np.zeros(-n % 64, np.uint64)])
    bits = np.unpackbits(padded.view(np.uint8).reshape(-1, 64, 8), axis=2, bitorder="little")
    planes = np.ascontiguousarray(np.packbits(bits.transpose(0, 2, 1), axis=2, bitorder="little")).view(np.uint64)[:, :, 0]
    levels = distance.bit_length()
    rows, step = np.arange(n), 0
    while len(rows := rows[last[rows] // 64 >= rows // 64 + step]):
        for k in range(0, len(rows), 1 << 16):
            row = rows[k : k + (1 << 16)]
            block, own = row // 64 + step, prints[row]
            # Counters start so high that the overflow of the top one marks distances over the limit.
            start = (1 << levels) - 1 - distance
            count = [np.full(len(row), _FULL if start >> level & 1 else 0, np.uint64) for level in range(levels)]
            beyond = np.zeros(len(row), np.uint64)
            for bit in range(64):
                carry = planes[block, bit] ^ (_FULL * (own >> np.uint64(bit) & np.uint64(1)))
                for level in range(levels):
                    count[level], carry = count[level] ^ carry, count[level] & carry
                beyond |= carry
                if bit % 8 == 7:
                    open_ = beyond != _FULL
                    if not open_.all():
                        row, block, own, beyond = row[open_], block[open_], own[open_], beyond[open_]
                        count = [c[open_] for c in count]
            if len(row):
                hit, member = np.nonzero(np.unpackbits(
                    (~beyond).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
                i, j = row[hit], block[hit] * 64 + member
                right = (j > i) & (j <= last[i])
                yield i[right], j[right]
        step += 1


def _forest(prints: np.ndarray, last: np.ndarray, distance: int) -> np.ndarray:
    """For each fingerprint, the position of the first one that it is linked to through close pairs."""
    root = np.arange(len(prints))
    for i, j in close_pairs(prints, last, distance):
        while len(i):
            a, b = root[i], root[j]
            apart = a != b
            i, j, a, b = i[apart], j[apart], a[apart], b[apart]
            np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
            while (up := root[root]).tobytes() != root.tobytes():
                root = up
    return root


def close_links(prints: DataFrame, distance: int = 4, blocks: int = 6, part: int = 4096) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints (print: bigint) within the distance.

    They are a spanning forest of each sorted group, not all of its pairs, so a dense group yields
    no more links than members. Groups of over `part` members are dealt out over a grid of tasks.
    """
    edges = [round(64 * k / blocks) for k in range(blocks + 1)]
    spans = [((1 << high) - 1) ^ ((1 << low) - 1) for low, high in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(spans, blocks - distance)]
    masks = [mask - (1 << 64) if mask >> 63 else mask for mask in masks]
    keyed = prints.select("print", F.posexplode(F.array(*[F.lit(m) for m in masks])).alias("sort", "mask")).select(
        "print", "sort", F.col("print").bitwiseAND(F.col("mask")).alias("key"))
    large = keyed.groupBy("sort", "key").agg(F.count("*").alias("members")).where(F.col("members") > part)
    own = F.pmod(F.xxhash64("print"), F.col("parts"))
    cells = F.transform(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1),
                        lambda other: F.struct(F.least(own, other).alias("x"), F.greatest(own, other).alias("y")))
    dealt = keyed.join(large, ["sort", "key"], "left").withColumn(
        "parts", F.coalesce(F.ceil(F.col("members") / part), F.lit(1)).cast("bigint")).select(
        "print", "sort", "key", F.explode(cells).alias("cell")).select("print", "sort", "key", "cell.x", "cell.y")
    group = ["sort", "key", "x", "y"]

    def link(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest: pd.DataFrame | None = None
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            if rows.empty:
                continue
            fresh = (rows[group] != rows[group].shift()).any(axis=1).to_numpy()
            cut = int(np.flatnonzero(fresh)[-1])  # the last group may go on in the next batch
            rest = rows.iloc[cut:]
            if cut:
                yield linked(rows.iloc[:cut], fresh[:cut])
        if rest is not None:
            yield linked(rest, np.arange(len(rest)) == 0)

    def linked(rows: pd.DataFrame, fresh: np.ndarray) -> pd.DataFrame:
        first = np.flatnonzero(fresh)
        last = np.repeat(np.append(first[1:], len(rows)) - 1, np.diff(np.append(first, len(rows))))
        found = rows["print"].to_numpy()
        root = _forest(found.view(np.uint64), last, distance)
        moved = np.flatnonzero(root != np.arange(len(rows)))
        return pd.DataFrame({"a": found[moved], "b": found[root[moved]]})

    return dealt.repartition(*group).sortWithinPartitions(*group).mapInPandas(link, "a long, b long")


def simhash_groups(documents: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """Each document's fingerprint and the smallest doc_id that close fingerprints lead to.

    Returns doc_id, print (signed 64-bit fingerprint) and component_id. Documents with the same
    fingerprint are compared as one. A component whose doc_ids are all null has a null id.
    """
    hashed = F.pandas_udf(lambda texts: pd.Series([fingerprint(t, shingle) for t in texts], dtype="int64"), "long")
    marked = settle(documents.select("doc_id", hashed("text").alias("print")))
    prints = settle(marked.groupBy("print").agg(F.min("doc_id").alias("first")))
    roots = connected_components(close_links(prints.select("print"), distance))
    placed = prints.join(roots, F.col("print") == F.col("node"), "left").select(
        "print", "first", F.coalesce("root", "print").alias("root"))
    least = placed.groupBy("root").agg(F.min("first").alias("component_id"))
    return marked.join(placed.join(least, "root").select("print", "component_id"), "print").select(
        "doc_id", "print", "component_id")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its fingerprint in hexadecimal and the group of near-duplicates that it belongs to."""
    groups = simhash_groups(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
