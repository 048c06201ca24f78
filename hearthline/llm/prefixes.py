"""A trie of the beginnings that conversations share, built shard by shard from vertical bitmaps.

A shard is a bounded number of conversations. Its index holds, for each place and turn, the set of
conversations that have the turn there, as a bitset. From the root down, a node's bitset met with the
postings of the next place gives its children; their bits count the members, and members without a
next turn end at the node. Nodes of different shards are one if their turns are; sums join them. So a
beginning that a third of all conversations share is spread over many shards.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearthline.llm.tables import read_table, settle

ROOT = bytes(16)
#: Conversations, and their turns, after which a shard is full; a longer conversation is a shard of its own.
SHARD, SHARD_TURNS = 4096, 200_000


def shard_nodes(conversations: list[tuple[int, list[tuple[bytes, int]]]]) -> Iterator[tuple]:
    """The trie of one shard: for each node its key, its parent's, depth, last turn's size, members and those that end there.

    conversations holds an id and turns (digest, size) for each. A node's key is the digest of its turns in order.
    """
    postings: dict[tuple[int, bytes], int] = defaultdict(int)
    for k, (_, turns) in enumerate(conversations):
        for place, (turn, _) in enumerate(turns):
            postings[place, turn] |= 1 << k

    def ids(bits: int) -> list[int]:
        out = []
        while bits:
            low = bits & -bits
            out.append(conversations[low.bit_length() - 1][0])
            bits ^= low
        return out

    ready = [(ROOT, None, 0, 0, (1 << len(conversations)) - 1)]
    while ready:
        key, parent, depth, size, members = ready.pop()
        rest, ends = members, 0
        while rest:
            low = rest & -rest
            turns = conversations[low.bit_length() - 1][1]
            if depth == len(turns):
                ends |= low
                rest ^= low
            else:
                turn, length = turns[depth]
                child = members & postings[depth, turn]
                ready.append((hashlib.blake2b(key + turn, digest_size=16).digest(), key, depth + 1, length, child))
                rest &= ~child
        yield key, parent, depth, size, ids(members), ids(ends)


_NODE = ["key", "parent", "depth", "size", "members", "ends"]


def _tries(batches: Iterator[pd.DataFrame], limit: int) -> Iterator[pd.DataFrame]:
    """Nodes of the shards of a task, whose rows (conv_id, turn, size) come conversation by conversation."""
    shard: list[tuple[int, list[tuple[bytes, int]]]] = []
    held = 0
    for batch in batches:
        for conv_id, turn, size in batch.itertuples(index=False):
            if not shard or shard[-1][0] != conv_id:
                if len(shard) == limit or held >= SHARD_TURNS:
                    yield from _frames(shard)
                    shard, held = [], 0
                shard.append((conv_id, []))
            if turn is not None:
                shard[-1][1].append((turn, int(size)))
                held += 1
    if shard:
        yield from _frames(shard)


def _frames(shard: list[tuple[int, list[tuple[bytes, int]]]]) -> Iterator[pd.DataFrame]:
    rows = []
    for node in shard_nodes(shard):
        rows.append(node)
        if len(rows) == 20_000:
            yield pd.DataFrame(rows, columns=_NODE)
            rows = []
    yield pd.DataFrame(rows, columns=_NODE)


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of the ids that end at each node, joined by commas; rows (key, conv_id) come sorted."""
    own, digest = None, hashlib.sha256()
    for batch in batches:
        done = []
        for key, rows in batch.groupby("key", sort=False)["conv_id"]:
            line = ",".join(map(str, rows)).encode()
            if key == own:
                digest.update(b"," + line)
            else:
                if own is not None:
                    done.append((own, digest.hexdigest()))
                own, digest = key, hashlib.sha256(line)
        if done:
            yield pd.DataFrame(done, columns=["key", "ends_sha256"])
    if own is not None:
        yield pd.DataFrame([(own, digest.hexdigest())], columns=["key", "ends_sha256"])


def prefix_trie(turns: DataFrame, shard: int = SHARD) -> DataFrame:
    """One row for each distinct beginning of conversations, the empty one included.

    turns has conv_id (bigint), place (sorts the turns of a conversation), role and text; a conversation
    without turns is one row with a null place. Null roles and texts count as empty; rows without a
    conv_id are left out. Returns conv_id (the smallest member, which names a node together with depth),
    depth, parent_conv_id (null for the root), n_convs, n_children, n_leaves (childless nodes below, or
    itself), saved_tokens (over the node and all below: members but one, times the last text's bytes) and
    ends_sha256 (of the ids that end at the node, in order and joined by commas). Without conversations
    there are no nodes. Shards hold up to `shard` conversations.
    """
    role, text = (F.coalesce(c, F.lit("")).cast("binary") for c in ("role", "text"))
    turn = F.unhex(F.sha2(F.concat(F.unhex(F.lpad(F.hex(F.octet_length(role)), 16, "0")), role, text), 256))
    filled = F.col("place").isNotNull()
    rows = turns.where("conv_id IS NOT NULL").select(
        "conv_id", "place", F.when(filled, turn).alias("turn"), F.when(filled, F.octet_length(text)).alias("size"))
    schema = "key binary, parent binary, depth int, size long, members array<long>, ends array<long>"
    parts = rows.repartition("conv_id").sortWithinPartitions("conv_id", "place").select("conv_id", "turn", "size")
    parts = settle(parts.mapInPandas(lambda batches: _tries(batches, shard), schema))

    nodes = parts.groupBy("key").agg(
        F.first("parent").alias("parent"), F.first("depth").alias("depth"), F.first("size").alias("size"),
        F.min(F.array_min("members")).alias("conv_id"), F.sum(F.size("members")).alias("n_convs"))
    children = parts.where("parent IS NOT NULL").select("key", "parent").distinct().groupBy(F.col("parent").alias("key")).agg(
        F.count("*").alias("n_children"))
    nodes = settle(nodes.join(children, "key", "left").fillna(0, ["n_children"]))

    # A node belongs to its smallest member, so each conversation owns the last part of its own path. What lies
    # below a node is then the sum, over its members, of what they own from there on.
    path = parts.select("key", "depth", F.explode("members").alias("conv_id"))
    owned = nodes.select("conv_id", "depth", ((F.col("n_convs") - 1) * F.col("size")).alias("saved"),
                         (F.col("n_children") == 0).cast("long").alias("leaf"))
    onward = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    below = path.join(owned, ["conv_id", "depth"], "left").select(
        "key", F.sum("saved").over(onward).alias("saved"), F.sum("leaf").over(onward).alias("leaf")).groupBy("key").agg(
        F.sum("saved").alias("saved_tokens"), F.sum("leaf").alias("n_leaves"))
    ends = parts.select("key", F.explode("ends").alias("conv_id")).repartition("key").sortWithinPartitions("key", "conv_id")
    ends = ends.mapInPandas(_digests, "key binary, ends_sha256 string")
    above = nodes.where("n_children > 0").select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    found = nodes.join(below, "key").join(ends, "key", "left").join(above, "parent", "left")
    return found.select("conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves",
                        "saved_tokens", F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256"))


def _opening(conv_id: Column) -> Column:
    """How many turns a conversation takes over from the first of its five."""
    return F.crc32(conv_id.cast("string").cast("binary")) % 9


def branched(conversations: DataFrame) -> DataFrame:
    """Conversations as branches of the first of each five: its opening turns, then their own turns after as many.

    Turns are ordered by number, nulls first, then by role and text. The first conversation of five
    (ids c - c % 5) may be absent; then nothing comes before a conversation's own turns.
    """
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "role", "text")
    turns = conversations.where("conv_id IS NOT NULL").select(
        "conv_id", "role", "text", F.row_number().over(order).alias("number"))
    all_ids = conversations.where("conv_id IS NOT NULL").select("conv_id").distinct()
    openings = turns.where("number <= 8 AND conv_id % 5 = 0").withColumnRenamed("conv_id", "first")
    opening = all_ids.withColumn("first", F.col("conv_id") - F.col("conv_id") % 5).join(openings, "first").where(
        F.col("number") <= _opening(F.col("conv_id")))
    columns = ["conv_id", F.struct("part", "number").alias("place"), "role", "text"]
    both = opening.withColumn("part", F.lit(0)).select(*columns).union(
        turns.where(F.col("number") > _opening(F.col("conv_id"))).withColumn("part", F.lit(1)).select(*columns))
    return all_ids.join(both, "conv_id", "left")


def conversation_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trie of the conversations table, each conversation branching off the first of its five."""
    return prefix_trie(branched(read_table(spark, data_dir, "conversations")))
