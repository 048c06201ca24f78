"""Packing token sequences for training: few fixed-length sequences, documents cut only if longer than one.

Piece lengths are whole numbers up to the capacity, so the plan is made on their counts alone and
has the same size for any corpus. Linear grouping rounds large lengths up within groups of equal
cardinality; configurations of these few sizes fill sequences; the actual pieces take their places,
and best-fit puts small pieces into the room that remains.
"""

from __future__ import annotations

import base64
import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hearthline.llm.tables import read_table, settle

CAPACITY = 2048
#: Splits text before merging: contractions, words, numbers, other characters, white space.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
END_OF_TEXT = "<|endoftext|>"
#: Ranges that a length's pieces are ranked in.
RANGES = 64


def tokenizer(ranks: str) -> tiktoken.Encoding:
    """The byte-level tokenizer of a file of base64 tokens and ids; the end-of-text mark has the id after the last."""
    with open(ranks, "rb") as lines:
        merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(ranks), pat_str=SPLIT, mergeable_ranks=merges,
                             special_tokens={END_OF_TEXT: len(merges)})


def encoder(ranks: str) -> Callable[[str], list[int]]:
    """Turns a text into token ids.

    The fast tokenizer refuses texts with about a million blanks or line breaks in a row. For those, the
    same vocabulary is read from the .json file beside the ranks; it gives the same ids, but takes longer.
    """
    fast, thorough = tokenizer(ranks), []

    def encode(text: str) -> list[int]:
        try:
            return fast.encode(text, allowed_special="all")
        except ValueError:
            if not thorough:
                thorough.append(Tokenizer.from_file(os.path.splitext(ranks)[0] + ".json"))
            return thorough[0].encode(text, add_special_tokens=False).ids

    return encode


def cut_pieces(documents: DataFrame, ranks: str, capacity: int = CAPACITY, with_ids: bool = False,
               with_phase: bool = False) -> DataFrame:
    """Each document's token ids and a final 0, in pieces: doc_id, piece, start, length, ids_crc32 (and ids, phase).

    Only documents over the capacity are cut, so that all pieces but the first are full. Null texts
    count as empty. ranks is a tokenizer file that every executor can read, with its .json form beside it.
    with_phase keeps the documents' column phase.
    """
    schema = ("doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
              + ", phase int" * with_phase)
    columns = ["doc_id", "text", *["phase"] * with_phase]

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(ranks)
        for batch in batches:
            rows = []
            for doc_id, text, *phase in zip(*(batch[c] for c in columns)):
                ids = np.array([*encode(text or ""), 0], "<u4")
                start, end = 0, len(ids) % capacity or capacity
                while start < len(ids):
                    part = ids[start:end]
                    rows.append((None if pd.isna(doc_id) else int(doc_id), (start + capacity - 1) // capacity, start,
                                 len(part), zlib.crc32(part.tobytes()), *([part.astype("i4")] * with_ids), *phase))
                    start, end = end, end + capacity
            out = pd.DataFrame(rows, columns=[c.split()[0] for c in schema.split(", ")])
            yield out.astype({"doc_id": "Int64"})

    return documents.select(*columns).mapInPandas(cut, schema)


@dataclass
class _Run:
    """`times` sequences with pieces of the same lengths, and the room left in each."""

    times: int
    lengths: tuple[int, ...]
    room: int


def _fullest(sizes: list[int], stock: list[int], first: int, capacity: int) -> list[int]:
    """Groups whose sizes, the first among them, fill a sequence best; no group more often than its stock."""
    reach, steps = 1 << sizes[first], []
    limit = (1 << capacity + 1) - 1
    for k in range(first, len(sizes)):
        spare = min(stock[k] - (k == first), (capacity - sizes[first]) // sizes[k])
        while spare > 0 and not reach >> capacity & 1:
            steps.append((k, reach))
            reach |= reach << sizes[k] & limit
            spare -= 1
    total, chosen = reach.bit_length() - 1, [first]
    for k, before in reversed(steps):
        if not before >> total & 1:
            chosen.append(k)
            total -= sizes[k]
    return chosen


def plan_sequences(counts: np.ndarray, groups: int = 2000, small: int = 64) -> list[_Run]:
    """Runs of like sequences that hold counts[k] pieces of each length k; len(counts) - 1 is the capacity."""
    capacity = len(counts) - 1
    large = [(k, int(counts[k])) for k in range(capacity, small, -1) if counts[k]]
    each = -(-sum(n for _, n in large) // groups) or 1
    sizes: list[int] = []
    members: list[list[list[int]]] = []
    free = 0
    for length, n in large:
        while n:
            if not free:
                sizes.append(length)
                members.append([])
                free = each
            take = min(n, free)
            members[-1].append([length, take])
            free, n = free - take, n - take
    stock = [sum(n for _, n in m) for m in members]
    runs: list[_Run] = []
    for first in range(len(sizes)):
        while stock[first]:
            chosen = _fullest(sizes, stock, first, capacity)
            times = min(stock[k] // chosen.count(k) for k in set(chosen))
            for k in chosen:
                stock[k] -= times
            places = [_take(members[k], times) for k in chosen]
            while times:  # actual pieces stand in the places of the rounded ones
                same = min(place[0][1] for place in places)
                lengths = tuple(place[0][0] for place in places)
                runs.append(_Run(same, lengths, capacity - sum(lengths)))
                times -= same
                for place in places:
                    place[0][1] -= same
                    if not place[0][1]:
                        del place[0]
    return _best_fit(runs, counts, min(small, capacity), capacity)


def _take(group: list[list[int]], times: int) -> list[list[int]]:
    """Take so many pieces out of a group's [length, number] entries, longest first."""
    taken = []
    while times:
        length, n = group[0]
        use = min(n, times)
        taken.append([length, use])
        group[0][1] -= use
        times -= use
        if use == n:
            del group[0]
    return taken


def _best_fit(runs: list[_Run], counts: np.ndarray, small: int, capacity: int) -> list[_Run]:
    """Add the small pieces, longest first, each where the least room that holds it is left."""
    by_room: dict[int, list[_Run]] = {}
    rooms: list[int] = []

    def put(run: _Run) -> None:
        if run.room not in by_room:
            by_room[run.room] = []
            insort(rooms, run.room)
        by_room[run.room].append(run)

    for run in runs:
        put(run)
    for length in range(small, 0, -1):
        n = int(counts[length])
        while n:
            place = bisect_left(rooms, length)
            if place == len(rooms):
                put(_Run(-(-n * length // capacity), (), capacity))
                continue
            room = rooms[place]
            run = by_room[room].pop()
            if not by_room[room]:
                del by_room[room], rooms[place]
            fit = min(room // length, n)
            times = min(run.times, n // fit)
            put(_Run(times, run.lengths + (length,) * fit, room - fit * length))
            n -= times * fit
            if run.times > times:
                put(_Run(run.times - times, run.lengths, room))
    return [run for same in by_room.values() for run in same if run.lengths]


def _places(runs: list[_Run], capacity: int, sequence: int) -> tuple[np.ndarray, np.ndarray]:
    """Where each length's pieces go, in order: the first rank (length and rank as one number), sequence and offset.

    Sequences are numbered from the one given.
    """
    used = [0] * (capacity + 1)
    keys, values = [], []
    for run in runs:
        offset = 0
        for length in run.lengths:
            keys.append(length << 48 | used[length])
            values.append((sequence, offset))
            used[length] += run.times
            offset += length
        sequence += run.times
    order = np.argsort(np.array(keys, np.int64))
    return np.array(keys, np.int64)[order], np.array(values, np.int64).reshape(-1, 2)[order]


def pack(pieces: DataFrame, capacity: int = CAPACITY, phases: int = 1) -> DataFrame:
    """Pieces (doc_id, piece, length, ...) with the sequence that holds them and their offset in it.

    Sequences are numbered from 0. With several phases, the pieces' column phase (0 to phases - 1) tells
    when they are due: each phase is packed by itself, and its sequences follow those of the one before.
    """
    phase = F.col("phase") if phases > 1 else F.lit(0)
    pieces = settle(pieces.withColumn("_row", F.monotonically_increasing_id()))
    ranged = pieces.withColumn("_phase", phase).withColumn("_range", F.pmod(F.xxhash64("_row"), F.lit(max(1, RANGES // phases))))
    ranges = settle(ranged.groupBy("_phase", "length", "_range").agg(F.count("*").alias("n")))
    counts = np.zeros((phases, capacity + 1), np.int64)
    for number, length, n in ranges.groupBy("_phase", "length").agg(F.sum("n")).collect():  # one row for each length
        counts[number, length] = n
    plans, sequence = [], 0
    for own in counts:
        full = _Run(int(own[capacity]), (capacity,), 0)  # full pieces are sequences of their own
        own[capacity] = 0
        runs = plan_sequences(own) + [full] * (full.times > 0)
        plans.append(_places(runs, capacity, sequence))
        sequence += sum(run.times for run in runs)
    plan = pieces.sparkSession.sparkContext.broadcast(plans)
    before = Window.partitionBy("_phase", "length").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    earlier = ranges.select("_phase", "length", "_range", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy("_phase", "length", "_range").orderBy("_row")) - 1
    ranked = ranged.withColumn("_rank", within).join(F.broadcast(earlier), ["_phase", "length", "_range"])

    @F.pandas_udf("sequence_id long, offset long")
    def place(phase: pd.Series, length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        key = length.to_numpy(np.int64) << 48 | rank.to_numpy(np.int64)
        found = np.zeros((len(key), 2), np.int64)
        for number in phase.unique():
            keys, values = plan.value[number]
            own = np.flatnonzero(phase == number)
            at = np.searchsorted(keys, key[own], "right") - 1
            found[own] = values[at]
            found[own, 0] += key[own] - keys[at]
        return pd.DataFrame(found, columns=["sequence_id", "offset"])

    packed = ranked.withColumn("_place", place("_phase", "length", F.col("_before") + F.col("_rank")))
    return packed.select(*pieces.drop("_row").columns, "_place.sequence_id", "_place.offset")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces with their places in training sequences of 2048 tokens.

    The tokenizer file is byte_bpe_50k.tiktoken in the folder that TOKENIZER_DIR names.
    """
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return pack(cut_pieces(read_table(spark, data_dir, "documents"), ranks))
