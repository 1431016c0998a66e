"""Prefix nodes of conversations against a brute-force trie."""

import hashlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from tidings.llm import prefix_trie
from tidings.llm.common import prepare

SCHEMA = "conv_id long, turn long, role string, text string, node_key string, depth long, path string"


def brute_force(conversations: dict[int, tuple]) -> dict[tuple[int, int], tuple]:
    members, ends = defaultdict(list), defaultdict(list)
    for c in sorted(conversations):
        for d in range(len(conversations[c]) + 1):
            members[conversations[c][:d]].append(c)
        ends[conversations[c]].append(c)
    children, leaves, saved = Counter(p[:-1] for p in members if p), Counter(), Counter()
    for p in members:
        for d in range(len(p) + 1):
            leaves[p[:d]] += children[p] == 0
            saved[p[:d]] += (len(members[p]) - 1) * len(p[-1][1]) if p else 0
    digest = lambda ids: hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
    return {(m[0], len(p)): (members[p[:-1]][0] if p else None, len(m), children[p], leaves[p], saved[p], digest(ends[p])) for p, m in members.items()}


def found(nodes) -> dict[tuple[int, int], tuple]:
    return {(r["conv_id"], r["depth"]): (r["parent_conv_id"], r["n_convs"], r["n_children"], r["n_leaves"], r["saved_tokens"], r["ends_sha256"]) for r in nodes.collect()}


@pytest.fixture(scope="module")
def talks(spark):
    """Made-up chats: a hot opening, copies, one chat that begins another, a very long one, null and empty turns."""
    prepare(spark)
    draw = np.random.default_rng(5)
    chats = {c: [("user", "hello")] * (c % 3 > 0) + [("bot" if d % 2 else "user", f"t{draw.integers(3)}" * int(draw.integers(1, 4))) for d in range(draw.integers(0, 6))] for c in range(300)}
    chats |= {c: [("user", "same"), ("bot", "é\n")] for c in range(1000, 1200)} | {5000 + i: [("user", "same")] * n for i, n in enumerate((1, 2, 150))} | {-7: [("", "")]}
    return {c: tuple(t) for c, t in chats.items() if t}


@pytest.mark.parametrize("shard_turns", [40, 1 << 18])
def test_nodes_equal_a_brute_force_trie(spark, talks, shard_turns):
    rows = [(c, i if i else None, role or None, text or None, "x", 1, "x") for c, turns in talks.items() for i, (role, text) in enumerate(turns)]
    stored = spark.createDataFrame(rows[::-1], SCHEMA).repartition(5)
    assert found(prefix_trie.prefix_nodes(prefix_trie.turn_sequences(stored), shard_turns)) == brute_force(talks)


def test_conversations_without_turns_belong_to_the_root(spark):
    empty = spark.createDataFrame([(3, []), (2, [])], "conv_id long, turns array<struct<turn_id: binary, n_chars: long>>")
    assert found(prefix_trie.prefix_nodes(empty)) == brute_force({3: (), 2: ()})


def test_repeated_turns_and_missing_ids(spark):
    rows = [(1, 0, "user", "a", "x", 1, "x")] * 2 + [(None, 0, "user", "a", "x", 1, "x")]
    sequences = prefix_trie.turn_sequences(spark.createDataFrame(rows, SCHEMA))
    assert [len(r["turns"]) for r in sequences.collect()] == [2]
    assert prefix_trie.prefix_nodes(sequences.limit(0)).count() == 0


def test_arrays_hold_every_child_once():
    draw = np.random.default_rng(1)
    rows = np.unique(draw.integers(0, 40, (3000, 4)), axis=0)
    trie = prefix_trie.DoubleArrayTrie([(np.arange(len(rows)), rows[:, d]) for d in range(4)], len(rows))
    nodes = np.zeros(len(rows), "i8")
    for d in range(4):
        nodes = trie.walk(nodes, rows[:, d])
        assert len(np.unique(nodes)) == len(np.unique(rows[:, : d + 1], axis=0)) and nodes.min() > 0
    assert (trie.walk(nodes, rows[:, 0]) == -1).all()
    assert len(trie.check) < 4 * (trie.check != -1).sum()
