"""The conversation trie against one built turn by turn."""

import hashlib
import random
import zlib
from collections import defaultdict

import pytest

from hearthline.llm import prefixes


def rebuilt(rows):
    """Each conversation's turns after branching, worked out one by one."""
    turns = defaultdict(list)
    for conv_id, turn, role, text in rows:
        turns[conv_id].append((turn is not None, turn or 0, role is not None, role or "", text is not None, text or ""))
    turns = {c: [(t[3], t[5]) for t in sorted(own)] for c, own in turns.items()}
    out = {}
    for c, own in turns.items():
        h = zlib.crc32(str(c).encode()) % 9
        out[c] = turns.get(c - c % 5, [])[:h] + own[h:]
    return out


def plain_trie(conversations):
    members = defaultdict(list)
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    out = []
    for node, own in members.items():
        below = [p for p in members if p[: len(node)] == node]
        children = [p for p in below if len(p) == len(node) + 1]
        leaves = [p for p in below if not any(len(q) == len(p) + 1 and q[:-1] == p for q in below)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p)
        ends = ",".join(map(str, sorted(c for c in own if len(conversations[c]) == len(node))))
        out.append((min(own), len(node), min(members[node[:-1]]) if node else None, len(own), len(children), len(leaves), saved,
                    hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.fixture(scope="module")
def turns():
    """Made-up chat turns: few texts, so that beginnings are shared; nulls, ties, repeats and gaps between ids."""
    draw = random.Random(4)
    rows = []
    for c in [*range(60), *range(100, 160, 3), 10**12, 10**12 + 1]:
        rows += [(c, k if draw.random() < 0.95 else None, draw.choice(["user", "bot"]) if k else "user",
                  draw.choice(["hi", "hi", "é", "", None])) for k in range(draw.choice([1, 3, 9, 12]))]
    return rows + rows[:9]


@pytest.mark.parametrize("shard", [4096, 7])
def test_trie_equals_plain_prefixes(spark, turns, shard):
    table = spark.createDataFrame([(*t, 0, "x") for t in turns], "conv_id long, turn int, role string, text string, depth int, key string")
    found = sorted((tuple(r) for r in prefixes.prefix_trie(prefixes.branched(table.repartition(3)), shard).collect()), key=str)
    assert found == plain_trie(rebuilt(turns))
    assert prefixes.prefix_trie(prefixes.branched(table.limit(0))).count() == 0


def test_shard_of_conversations_that_end_inside_others():
    turn = [(bytes([k]) * 32, k) for k in range(3)]
    nodes = {(n[2], tuple(n[4])): n for n in prefixes.shard_nodes([(5, turn), (6, turn[:2]), (7, []), (8, turn[1:])])}
    assert {k: n[5] for k, n in nodes.items()} == {
        (0, (5, 6, 7, 8)): [7], (1, (5, 6)): [], (2, (5, 6)): [6], (3, (5,)): [5], (1, (8,)): [], (2, (8,)): [8]}
