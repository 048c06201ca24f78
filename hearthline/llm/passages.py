"""Passages that repeat across documents, with small differences, found by chaining shared seeds.

Each document picks seeds among its five-word runs so that any 20 words in common share one. A seed
leads to the first document that holds it, never to all others, so a passage in a third of the corpus
costs one match for each document and seed. Matches between two documents are chained in order, and
the words along each chain are aligned to find where the passage begins, ends and differs.

The seeds of one passage can lead to different documents that each hold a part of it. So two neighbouring
seeds that lead to different documents also lead, as a pair, to the first document that holds both. And
every stretch of the least length leads to the first document that holds it whole, unless one earlier
document is already known to hold all the words around it: that one has the stretch too, so the stretch's
first holder never leaves it out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearthline.llm import words
from hearthline.llm.tables import read_table, store

RUN = 5
#: Of this many neighbouring runs, the one with the least hash is a seed.
WINDOW = 16
#: Words looked at before the first and after the last seed of a chain.
MARGIN = 2 * (RUN + WINDOW)
#: Equal runs that begin less than so many words apart count as one text going round in a short circle.
CIRCLE = 50
#: What a seed is worth in a chain, and what a skipped word in either document costs.
SEED_SCORE, GAP_COST = 10.0, 0.1
ODD = np.uint64(0xD6E8FEB86659FD93)
#: Words worked on at once; working memory is about 100 bytes for each.
STRIP_WORDS = 300_000
#: No seed has the next one farther away, as far as that is recorded.
FARTHEST = 128
#: Where a repeated seed first occurs: in an earlier document or in its own. Odd seeds are told apart from both.
EARLIER, OWN, ODD_SEED, LONE_ODD = range(4)


def pick_seeds(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Seeds of all texts: hash, text, the place of the run's first word, and what stands before it.

    Runs that recur within CIRCLE words are told apart by their number, so that the second meets the
    second; their seeds are odd. All other places of a run have the same, even seed. The last run of a text
    is a seed too. What stands before is a hash of the words since the seed before (or since the text began),
    with their number in the last 5 bits (0 if it takes more).
    """
    (found,), counts = words.words(*words.characters([t.lower() for t in texts]))
    total = len(found) - RUN + 1
    if total < 1:
        return np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint32)
    owner = np.repeat(np.arange(len(texts)), counts)
    runs = words.joined(*(found[k : k + total] for k in range(RUN)))
    inside = owner[:total] == owner[RUN - 1 :]
    runs[~inside] = ~np.uint64(0)
    least = np.concatenate([runs, np.full(WINDOW - 1, ~np.uint64(0))])
    step = 1
    while step < WINDOW:  # least[k] becomes the minimum of the window that begins there
        least[:-step] = np.minimum(least[:-step], least[step:])
        step *= 2
    # Windows over the end of a text don't count, so a text's seeds don't depend on its neighbours.
    within = np.zeros(total, bool)
    within[: max(0, total - WINDOW + 1)] = owner[: max(0, total - WINDOW + 1)] == owner[WINDOW + RUN - 2 :]
    reach = np.concatenate([np.zeros(WINDOW - 1, np.uint64), np.where(within, least[:total], np.uint64(0))])
    step = 1
    while step < WINDOW:
        reach[:-step] = np.maximum(reach[:-step], reach[step:])
        step *= 2
    # One word over and over gives equal runs; every WINDOW-th of them will do.
    begins = np.flatnonzero(np.concatenate([[True], runs[1:] != runs[:-1]]))
    inner = np.arange(total) - np.repeat(begins, np.diff(begins, append=total))
    chosen = (reach[:total] == runs) & inside & (inner % WINDOW == 0)
    ends = np.cumsum(counts)
    chosen[ends[counts >= WINDOW + RUN - 1] - RUN] = True
    at = np.flatnonzero(chosen)
    seed, text = runs[at], owner[at]
    order = np.lexsort((at, seed, text))
    apart = (np.diff(seed[order]) != 0) | (np.diff(text[order]) != 0) | (np.diff(at[order]) >= CIRCLE)
    fresh = np.concatenate([[True], apart])[: len(order)]
    number = np.empty(len(at), np.uint64)
    first = np.flatnonzero(fresh)
    number[order] = np.arange(len(order)) - np.repeat(first, np.diff(first, append=len(order)))
    seed = words.mix(seed + number) & ~np.uint64(1) | (number > 0)
    start = (ends - counts)[text]
    since = np.maximum(start, np.concatenate([[0], at[:-1]])[: len(at)])
    # Sums of words weighed by powers of an odd number; its inverse takes the place out again.
    power = np.multiply.accumulate(np.full(len(found), ODD))
    back = np.multiply.accumulate(np.full(len(found), np.uint64(pow(int(ODD), -1, 2**64))))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(found * power, dtype=np.uint64)])
    before = words.mix(words.mix((sums[at] - sums[since]) * back[since]))
    number = np.where(at - since < 32, at - since, 0).astype(np.uint64)
    return seed, text, at - start, (before >> np.uint64(32) & ~np.uint64(31) | number).astype(np.uint32)


def outside(total: int, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Which places below total lie in none of the ranges; ranges that end before they begin are empty."""
    change = np.zeros(max(0, total) + 1, np.int64)
    real = end > begin
    np.add.at(change, np.clip(begin[real], 0, len(change) - 1), 1)
    np.add.at(change, np.clip(end[real], 0, len(change) - 1), -1)
    return np.cumsum(change[:-1]) == 0


def open_places(length: int, at: np.ndarray, least: int) -> np.ndarray:
    """Where stretches of `least` words begin that other documents may hold; at: repeated seeds.

    Any 2 * WINDOW runs in common share a seed, so a stretch with that many runs and no repeated seed is
    left out.
    """
    edges = np.concatenate([[-1], np.sort(at), [length - RUN + 1]])
    begin, end = edges[:-1] + 1 - max(0, least - RUN + 1 - 2 * WINDOW), edges[1:] - 2 * WINDOW + 1
    bare = (end > edges[:-1] + 1) & (least - RUN + 1 >= 2 * WINDOW)
    return outside(length - least + 1, begin[bare], end[bare])


def around(at: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Ranges of places whose stretches have the seed in their middle.

    There, every window that can pick the seed lies within the stretch, so all documents with the stretch
    have the seed. Each stretch has a seed in its middle, if it has 3 * WINDOW - 2 runs or more.
    """
    return at - (least - RUN + 1 - WINDOW), at - WINDOW + 2


def known_runs(at: np.ndarray, since: np.ndarray, first: np.ndarray, first_at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Longest runs of words, from begin to end, that one earlier document holds in the same order.

    Each seed stands for the words from `since` to its end, which the document `first` has before first_at too.
    """
    order = np.lexsort((at, first_at - at, first))
    at, since, first, shift = at[order], since[order], first[order], (first_at - at)[order]
    apart = (first[1:] != first[:-1]) | (shift[1:] != shift[:-1]) | (since[1:] > at[:-1] + RUN)
    begins = np.flatnonzero(np.concatenate([[True], apart])[: len(at)])
    return since[begins], at[np.append(begins[1:], len(at)) - 1] + RUN if len(at) else at


class Strip:
    """Documents laid end to end, so far apart that no range around a seed of one reaches into another.

    All their places are worked on at once. `seeds` has the repeated seeds of each document in lists and
    `lengths` the number of words of each.
    """

    def __init__(self, seeds: pa.RecordBatch, lengths: np.ndarray, least: int):
        self.least, self.lengths = least, lengths
        self.begins = np.cumsum(lengths + least + FARTHEST) - lengths - FARTHEST
        self.total = int(self.begins[-1] + lengths[-1])
        self.kind, self.first_id, self.first_at = (flat(seeds, c) for c in ("kind", "first_id", "first_at"))
        self.text = np.repeat(np.arange(len(lengths)), seeds.column("at").value_lengths().to_numpy())
        self.at, self.since, self.previous, self.next = (
            flat(seeds, c) + self.begins[self.text] for c in ("at", "since", "previous", "next"))

    def unsettled(self) -> np.ndarray:
        """Where stretches begin that other documents may hold, though no single earlier one is known to."""
        size, ends = self.total - self.least + 1, self.begins + self.lengths
        earlier = self.kind == EARLIER
        begin, end = known_runs(self.at[earlier], self.since[earlier], self.first_id[earlier], self.first_at[earlier])
        places = ~outside(size, self.begins, ends - self.least + 1)
        places &= open_places(self.total, np.concatenate([self.at, self.begins - 1, ends - RUN + 1]), self.least)
        places &= outside(size, begin, end - self.least + 1)
        # The seeds beside repeated ones that aren't repeated themselves; the first place may be the beginning of the text.
        lone = np.setdiff1d(np.concatenate([self.previous, self.next]), np.append(self.at, self.begins))
        return places & outside(size, *around(lone, self.least))


def flat(batch: pa.RecordBatch, column: str) -> np.ndarray:
    """The items of all lists in a column."""
    return batch.column(column).flatten().to_numpy(zero_copy_only=False)


def strips(batch: pa.RecordBatch, lengths: np.ndarray, least: int) -> Iterator[tuple[pa.RecordBatch, Strip]]:
    """The documents of a batch in strips of about STRIP_WORDS words (a longer document stands alone)."""
    ends = np.cumsum(lengths)
    begin = 0
    while begin < len(lengths):
        before = ends[begin] - lengths[begin]
        end = max(begin + 1, int(np.searchsorted(ends, before + STRIP_WORDS, "right")))
        part = batch.slice(begin, end - begin)
        yield part, Strip(part, lengths[begin:end], least)
        begin = end


def pick_stretches(own: np.ndarray, place: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and places of the stretches of `least` words that begin at the given places.

    Of a stretch that recurs while it still lasts, enough places stay to cover all its words.
    """
    if not len(place):
        return np.empty(0, np.uint64), place
    power, length, done, parts = words.mix(own.astype(np.uint64)), 1, 0, []
    while True:  # power[k] is the hash of the `length` words from k
        if least & length:
            parts.append(power[place + done])
            done += length
        if done == least:
            break
        power, length = words.joined(power[:-length], power[length:]), 2 * length
    stretch = words.joined(*parts)
    order = np.lexsort((place, stretch))
    stretch, place = stretch[order], place[order]
    fresh = np.concatenate([[True], (stretch[1:] != stretch[:-1]) | (np.diff(place) >= least)])
    first = np.flatnonzero(fresh)
    block = (place - np.repeat(place[first], np.diff(first, append=len(place)))) // max(1, least // 2)
    kept = fresh | (np.diff(block, prepend=-1) != 0)
    return stretch[kept], place[kept]


def chain(at: np.ndarray, first_at: np.ndarray) -> list[np.ndarray]:
    """Chains of matches that rise in both documents, as positions in the arrays; at rises strictly.

    A match continues the chain that scores best after the cost of the words between. The best end
    below each place of the other document is kept in a Fenwick tree of maxima.
    """
    _, rank = np.unique(first_at, return_inverse=True)
    ranks, n = rank.tolist(), int(rank.max()) + 1
    far = (GAP_COST * (at + first_at)).tolist()
    best, who = [0.0] * (n + 1), [-1] * (n + 1)
    scores, before = [], []
    for i, place in enumerate(ranks):
        value, previous, k = 0.0, -1, place
        while k:
            if best[k] > value:
                value, previous = best[k], who[k]
            k &= k - 1
        gain = value - far[i]
        if gain <= 0:
            gain, previous = 0.0, -1
        scores.append(SEED_SCORE + gain)
        before.append(previous)
        value, k = scores[-1] + far[i], place + 1
        while k <= n:
            if value > best[k]:
                best[k], who[k] = value, i
            k += k & -k
    used, chains = [False] * len(ranks), []
    for i in np.argsort(-np.array(scores), kind="stable").tolist():
        links = []
        while i >= 0 and not used[i]:
            used[i] = True
            links.append(i)
            i = before[i]
        if links:
            chains.append(np.array(links[::-1]))
    return chains


def align(own: np.ndarray, first: np.ndarray, at: np.ndarray, first_at: np.ndarray, least: int,
          similarity: float) -> list[tuple[int, int, int, float]]:
    """Passages along one chain: (begin, end, begin in the first document, share of runs in common).

    Between two seeds, words are held against the other document at the shift of either seed. A
    passage is a stretch whose five-word runs are common to at least the share `similarity`.
    """
    i = np.arange(len(own))
    left = np.searchsorted(at, i, "right") - 1
    shifts = first_at - at
    common = np.zeros(len(own) - RUN + 1, bool)
    for shift in (shifts[np.maximum(left, 0)], shifts[np.minimum(left + 1, len(at) - 1)]):
        there = i + shift
        inside = (there >= 0) & (there < len(first))
        same = inside & (own == first[np.where(inside, there, 0)])
        held = same[: len(common)]
        for k in range(1, RUN):
            held = held & same[k : k + len(common)]
        common |= held
    edges = np.flatnonzero(np.diff(common, prepend=False, append=False)).reshape(-1, 2).tolist()
    loss, found, k = similarity / (1 - similarity), [], 0
    while k < len(edges):
        total = best = 0.0
        end, after = k, edges[k][0]
        for j in range(k, len(edges)):
            total -= loss * (edges[j][0] - after)
            if total < 0:
                break
            after = edges[j][1]
            total += after - edges[j][0]
            if total >= best:
                best, end = total, j
        begin, stop = edges[k][0], edges[end][1] + RUN - 1
        if stop - begin >= least:
            shift = int(shifts[max(0, np.searchsorted(at, begin, "right") - 1)])
            found.append((begin, stop, begin + shift, float(common[begin : edges[end][1]].mean())))
        k = end + 1
    return found


def _groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Batches of sorted rows cut so that no group goes on in the next."""
    rest: list[pd.DataFrame] = []
    for batch in batches:
        if batch.empty:
            continue
        changes = np.flatnonzero((batch[keys] != batch[keys].shift()).any(axis=1).to_numpy())
        cut = int(changes[-1])
        if cut == 0 and rest and (rest[-1][keys].iloc[-1] == batch[keys].iloc[0]).all():
            rest.append(batch)
            continue
        yield pd.concat([*rest, batch.iloc[:cut]], ignore_index=True)
        rest = [batch.iloc[cut:]]
    if rest:
        yield pd.concat(rest, ignore_index=True)


def repeated_passages(documents: DataFrame, least: int = 50, similarity: float = 0.8) -> DataFrame:
    """Passages of at least `least` words that an earlier document (by doc_id) holds too.

    Returns doc_id, start_word and end_word (exclusive), first_doc_id, first_start_word and
    similarity, the share of the passage's five-word runs that both have. Words stand between ASCII
    white space and are compared in lower case. doc_id must tell documents apart; those without one
    take no part. A passage can be listed against more than one earlier document.

    Every word within `least` equal words in a row that an earlier document holds is in a passage. One with
    differences in each such row is found if two of its seeds, or a pair of neighbouring seeds that lead to
    different documents, first occur in the same earlier document.
    """
    texts = documents.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def seeds(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            done, ids = 0, batch["doc_id"].to_numpy()
            for part in words.chunks(batch["text"]):
                seed, text, at, before = pick_seeds(part)
                ahead = np.where(np.diff(text, append=-1) == 0, np.diff(at, append=0), 0)
                yield pd.DataFrame({"seed": seed.view(np.int64), "doc_id": ids[done + text], "at": at.astype(np.int32),
                                    "ahead": np.where(ahead < 128, ahead, 0).astype(np.int8),
                                    "before": before.view(np.int32)})
                done += len(part)

    def chains(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in _groups(batches, ["doc_id", "first_id"]):
            rows = rows[(rows[["doc_id", "first_id", "at"]] != rows[["doc_id", "first_id", "at"]].shift()).any(axis=1)]
            doc, first, at, first_at = (rows[c].to_numpy() for c in ("doc_id", "first_id", "at", "first_at"))
            begins = np.flatnonzero(np.concatenate([[True], (doc[1:] != doc[:-1]) | (first[1:] != first[:-1])]))[: len(rows)]
            out = []
            for a, b in zip(begins.tolist(), [*begins[1:].tolist(), len(rows)]):
                if b - a > 1:  # a passage of 50 words has two seeds or more
                    for links in chain(at[a:b], first_at[a:b]):
                        if len(links) > 1 and at[a + links[-1]] - at[a + links[0]] + RUN + 2 * MARGIN >= least:
                            out.append((doc[a], first[a], at[a + links], first_at[a + links]))
            yield pd.DataFrame(out, columns=["doc_id", "first_id", "at", "first_at"])

    def numbered(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            done, ids = 0, batch["doc_id"].to_numpy()
            for part in words.chunks(batch["text"]):
                (found,), counts = words.words(*words.characters([t.lower() for t in part]))
                own = np.split((found >> np.uint64(32)).astype(np.uint32).view(np.int32), np.cumsum(counts)[:-1])
                yield pd.DataFrame({"doc_id": ids[done : done + len(part)], "words": own})
                done += len(part)

    def wanting(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Seeds in the middle of stretches that no single earlier document is known to hold, but several may."""
        for batch in batches:
            if not batch.num_rows:
                continue
            counts = batch.column("at").value_lengths().to_numpy()
            last = np.maximum.reduceat(flat(batch, "at"), np.cumsum(counts) - counts)
            for _, r in strips(batch, last.astype(np.int64) + RUN + 2 * WINDOW + least, least):
                odd = r.kind >= ODD_SEED
                # A document that is the first with a seed is the first with the stretches around it.
                wants = r.unsettled()
                wants &= outside(len(wants), *around(r.at[r.kind == OWN], least))
                total = np.concatenate([[0], np.cumsum(wants)])

                def any_in(begin: np.ndarray, end: np.ndarray) -> np.ndarray:
                    return total[np.clip(end, 0, len(wants))] > total[np.clip(begin, 0, len(wants))]

                chosen = any_in(r.begins, r.begins + r.lengths)[r.text] & ~odd
                if least >= 3 * WINDOW + RUN - 3:
                    plain = np.bincount(r.text[odd], minlength=len(r.begins)) == 0
                    chosen &= ~plain[r.text] | any_in(*around(r.at, least))
                yield pa.RecordBatch.from_pydict({"first_id": r.first_id[chosen], "first_at": r.first_at[chosen]})

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, r in strips(batch, batch.column("words").value_lengths().to_numpy().astype(np.int64), least):
                wanted = np.repeat(r.begins, part.column("wanted").value_lengths().to_numpy()) + flat(part, "wanted")
                idle = (r.kind < ODD_SEED) & ~np.isin(r.at, wanted)
                places = r.unsettled()
                places &= outside(len(places), *around(r.at[idle], least))
                own = np.zeros(r.total, np.int32)
                own[np.repeat(r.begins - np.cumsum(r.lengths) + r.lengths, r.lengths) + np.arange(r.lengths.sum())] = flat(part, "words")
                stretch, place = pick_stretches(own, np.flatnonzero(places), least)
                text = np.searchsorted(r.begins, place, "right") - 1
                yield pa.RecordBatch.from_pydict({
                    "stretch": stretch.view(np.int64), "doc_id": part.column("doc_id").to_numpy()[text],
                    "at": (place - r.begins[text]).astype(np.int32)})

    def with_first_holders(places: DataFrame, key: str, *more: str) -> DataFrame:
        """The places with the first document and place of their key; null if no other document holds it."""
        alike = Window.partitionBy(key)
        first = F.min(F.struct("doc_id", "at", *more)).over(alike)
        held = places.select("*", first.alias("first"), F.max("doc_id").over(alike).alias("last"))
        return held.select(*places.columns, *[
            F.when(F.col("last") > F.col("first.doc_id"), F.col(f"first.{c}")).alias(f"first_{c.removeprefix('doc_')}")
            for c in ("doc_id", "at", *more)])

    occurrences = texts.mapInPandas(seeds, "seed long, doc_id long, at int, ahead byte, before int")
    # A run that recurs within a circle may have another number elsewhere, so its odd seeds count as repeated.
    back = F.col("before").bitwiseAND(31)
    same = F.when(F.col("before") == F.col("first_before"), back).otherwise(0)
    kind = F.when(F.col("first_id").isNull(), LONE_ODD).when(F.col("seed") % 2 != 0, ODD_SEED).when(F.col("first_id") == F.col("doc_id"), OWN).otherwise(EARLIER)
    repeated = with_first_holders(occurrences, "seed", "before").where(
        "first_id is not null or seed % 2 != 0").select("doc_id", F.struct(
            "at", (F.col("at") - same).alias("since"), kind.alias("kind"), F.coalesce("first_id", "doc_id").alias("first_id"),
            F.coalesce("first_at", "at").alias("first_at"), (F.col("at") - back).alias("previous"),
            (F.col("at") + F.col("ahead")).alias("next")).alias("seed"))
    seeds_of = store(repeated.repartition("doc_id").groupBy("doc_id").agg(F.sort_array(F.collect_list("seed")).alias("seeds")))
    in_arrays = [F.col(f"seeds.{c}").alias(c) for c in ("at", "since", "kind", "first_id", "first_at", "previous", "next")]
    each_seed = seeds_of.select("doc_id", F.explode("seeds").alias("seed")).select("doc_id", "seed.*")
    pair = ["doc_id", "first_id"]

    # Where neighbouring seeds lead to different documents, both together lead to the first that has both.
    neighbours = F.explode(F.arrays_zip(F.col("shared").alias("one"), F.slice("shared", 2, F.size("shared")).alias("next")))
    shared = F.filter("seeds", lambda seed: seed["kind"] != LONE_ODD)
    turns = seeds_of.select("doc_id", shared.alias("shared")).where("size(shared) > 1").select("doc_id", neighbours.alias("seed")).select("doc_id", "seed.*").where(
        "one.first_id != next.first_id").select(
        F.xxhash64("one.first_id", "one.first_at", "next.first_id", "next.first_at").alias("turn"), "doc_id",
        F.col("one.at").alias("at"), F.col("next.at").alias("next_at"))
    turns = with_first_holders(turns, "turn", "next_at").where("doc_id > first_id")
    both = F.explode(F.array(F.struct("at", "first_at"), F.struct(F.col("next_at").alias("at"), F.col("first_next_at").alias("first_at"))))
    matches = each_seed.where("doc_id > first_id").select(*pair, "at", "first_at").union(
        turns.select(*pair, both.alias("both")).select(*pair, "both.*"))
    chained = store(matches.repartition(*pair).sortWithinPartitions(*pair, "at", "first_at").mapInPandas(
        chains, "doc_id long, first_id long, at array<int>, first_at array<int>"))

    def words_of(ids: DataFrame) -> DataFrame:
        """The words of these documents; the others are left out before their words travel."""
        return texts.join(ids.distinct(), "doc_id", "left_semi").mapInPandas(numbered, "doc_id long, words array<int>")


    wanted = store(seeds_of.select(*in_arrays).mapInArrow(wanting, "first_id long, first_at int").distinct())
    holders = store(each_seed.join(wanted, ["first_id", "first_at"]).groupBy("doc_id").agg(F.collect_set("at").alias("wanted")))
    places = store(words_of(holders.select("doc_id")).join(holders, "doc_id").join(
        seeds_of.select("doc_id", *in_arrays), "doc_id").mapInArrow(stretches, "stretch long, doc_id long, at int"))
    # Stretches that lie alike in both documents follow each other: the first and the last stand for all.
    alike = with_first_holders(places, "stretch").where("doc_id > first_id").groupBy(
        *pair, (F.col("first_at") - F.col("at")).alias("shift")).agg(F.min("at").alias("begin"), F.max("at").alias("end"))
    ends = F.array("begin", F.col("end") + least - RUN)
    chained = store(chained.union(alike.select(*pair, ends.alias("at"), F.transform(ends, lambda k: k + F.col("shift")))))
    all_words = words_of(chained.select(F.explode(F.array(*pair)).alias("doc_id"))).withColumnRenamed("doc_id", "id")

    def cut(side: str) -> list:
        begin = F.greatest(F.lit(0), F.element_at(side, 1) - MARGIN)
        length = F.element_at(side, -1) + RUN + MARGIN - begin
        return [begin.alias(f"{side}_begin"), F.slice("words", begin + 1, length).alias(f"{side}_words")]

    held = chained.join(all_words, F.col("doc_id") == F.col("id")).select(*chained.columns, *cut("at"))
    held = held.join(all_words, F.col("first_id") == F.col("id")).select(*held.columns, *cut("first_at"))

    def aligned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for r in batch.itertuples(index=False):
                for begin, end, first, share in align(r.at_words, r.first_at_words, r.at - r.at_begin,
                                                      r.first_at - r.first_at_begin, least, similarity):
                    out.append((r.doc_id, begin + r.at_begin, end + r.at_begin, r.first_id, first + r.first_at_begin, share))
            yield pd.DataFrame(out, columns=["doc_id", "start_word", "end_word", "first_doc_id", "first_start_word", "similarity"])

    found = held.mapInPandas(aligned, "doc_id long, start_word int, end_word int, first_doc_id long, "
                                      "first_start_word int, similarity double")
    # Seeds and stretches can lead to the same passage; what lies within another passage of the pair is dropped.
    longest_first = Window.partitionBy("doc_id", "first_doc_id").orderBy(
        "start_word", F.desc("end_word"), F.desc("similarity"), "first_start_word")
    reach = F.max("end_word").over(longest_first.rowsBetween(Window.unboundedPreceding, -1))
    return found.withColumn("reach", reach).where("reach is null or reach < end_word").drop("reach")


def shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of 50 words or more that documents share with earlier ones."""
    return repeated_passages(read_table(spark, data_dir, "documents"))
