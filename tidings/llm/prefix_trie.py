"""Shared beginnings of conversations: how much of a training batch is prefix that can be computed once.

Every turn becomes a digest and every conversation the row of its digests. Distinct rows are sorted
over the tasks, so the members of a prefix are neighbours and each task handles stretches of them
(shards). A shard numbers its turns densely and packs its trie into two arrays: the child of node
``s`` by turn ``c`` lies at ``BASE[s] + c``, and ``CHECK`` names the parent that owns a place. The
nodes found by walking it are final, except those on a shard's first and last row, which
neighbouring shards may share; their sums are merged afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.functions.plan import broadcast_if_small
from tidings.llm.common import stored

#: Bytes of a turn's digest.
WIDTH = 16
#: Ids hashed together are collected in runs of this many neighbouring values.
ID_RUN = 4096

FIELDS = [
    ("conv_id", "long"), ("depth", "long"), ("n_convs", "long"), ("n_children", "long"), ("n_leaves", "long"), ("saved_tokens", "long"), ("n_chars", "long"),
    ("parent_conv_id", "long"), ("turn_id", "binary"), ("ends", "binary"), ("node_key", "binary"), ("parent_key", "binary"),
]


def turn_id(role: str, text: str):
    """Digest of a turn's role and text; null counts as empty."""
    role_, text_ = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role, text))
    return F.unhex(F.md5(F.encode(F.concat(F.length(role_).cast("string"), F.lit(":"), role_, text_), "UTF-8")))


def turn_sequences(conversations: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """``conv_id`` and its ``turns`` in order: ``turn_id`` and ``n_chars`` of each.

    Null turn numbers come first; turns that share a number are ordered by role, then digest, and
    repeated rows are turns of their own. Rows with a null id belong to no conversation and are left out.
    A conversation's digests, 24 bytes a turn, must fit in memory; its texts needn't.
    """
    role = F.coalesce(F.col(role_col).cast("string"), F.lit(""))
    turn = F.struct(F.col(turn_col).alias("turn"), role.alias("role"), turn_id(role_col, text_col).alias("turn_id"), F.coalesce(F.length(F.col(text_col).cast("string")), F.lit(0)).cast("long").alias("n_chars"))
    turns = conversations.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("conv_id"), turn.alias("t"))
    return turns.groupBy("conv_id").agg(F.transform(F.sort_array(F.collect_list("t")), lambda t: F.struct(t.turn_id.alias("turn_id"), t.n_chars.alias("n_chars"))).alias("turns"))


class DoubleArrayTrie:
    """A trie over rows of dense codes in sorted order, packed into ``base`` and ``check``; the root is node 0."""

    def __init__(self, levels: list[tuple[np.ndarray, np.ndarray]], n_rows: int):
        """``levels[d]``: the rows longer than ``d`` and their codes at ``d``."""
        self.base, self.check = np.zeros(1, "i8"), np.full(1, -2, "i8")
        at = np.zeros(n_rows, "i8")
        for rows, codes in levels:
            parents = at[rows]
            new = np.flatnonzero(np.concatenate([[True], (parents[1:] != parents[:-1]) | (codes[1:] != codes[:-1])]))
            self._place(parents[new], codes[new])
            at[rows] = self.walk(parents, codes)

    def _grow(self, size: int) -> None:
        more = max(size - len(self.check), 0)
        if more:
            more += len(self.check) // 2
            self.base, self.check = np.concatenate([self.base, np.zeros(more, "i8")]), np.concatenate([self.check, np.full(more, -1, "i8")])

    def _place(self, parents: np.ndarray, codes: np.ndarray) -> None:
        """Give every parent a base at which the places of all its children are free."""
        starts = np.flatnonzero(np.concatenate([[True], parents[1:] != parents[:-1]]))
        sizes = np.diff(np.append(starts, len(parents)))
        for start, size in sorted(((a, n) for a, n in zip(starts.tolist(), sizes.tolist()) if n > 1), key=lambda g: -g[1]):
            own = codes[start : start + size]
            steps, free = own - own.min(), np.flatnonzero(self.check == -1)[:64] if size <= 64 else np.zeros(0, "i8")
            free = free[free + steps.max() < len(self.check)]
            fits = free[(self.check[free[:, None] + steps] == -1).all(1)]
            top = int(fits[0]) if len(fits) else 1 + int(np.flatnonzero(self.check != -1)[-1])
            self._grow(top + int(steps.max()) + 1)
            self.base[parents[start]] = top - own.min()
            self.check[top + steps] = parents[start]
        lone = starts[sizes == 1]
        self._grow(int((self.check != -1).sum()) + len(lone))
        free = np.flatnonzero(self.check == -1)[: len(lone)]
        self.base[parents[lone]], self.check[free] = free - codes[lone], parents[lone]

    def walk(self, nodes: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """The children of ``nodes`` by ``codes``; -1 where there is none."""
        to = self.base[nodes] + codes
        inside = (to >= 0) & (to < len(self.check))
        return np.where(inside & (self.check[np.where(inside, to, 0)] == nodes), to, -1)


def shard_nodes(rows: list[tuple[bytes, list[int], int, int, bytes]]) -> dict[str, list | np.ndarray]:
    """Columns of ``FIELDS`` for the nodes of one shard.

    ``rows`` are its distinct conversations in sorted order: digests, lengths of the texts, number of
    copies, smallest id, digest of the ids. Nodes with a ``node_key`` may go on in neighbouring shards: their
    sums leave out what they and the other keyed nodes add themselves.
    """
    raw = b"".join(r[0] for r in rows)
    lengths = np.asarray([len(r[0]) // WIDTH for r in rows])
    starts, chars = np.cumsum(lengths) - lengths, np.concatenate([np.asarray(r[1], "i8") for r in rows])
    copies, first = np.asarray([r[2] for r in rows]), np.asarray([r[3] for r in rows])
    long, spots = np.arange(len(rows)), []
    for d in range(int(lengths.max())):
        long = long[lengths[long] > d]
        spots.append((long, starts[long] + d))
    # Numbered level by level, so that siblings mostly get neighbouring numbers and pack well.
    digests = pa.FixedSizeBinaryArray.from_buffers(pa.binary(WIDTH), len(raw) // WIDTH, [None, pa.py_buffer(raw)])
    order = np.concatenate([s for _, s in spots]) if spots else np.zeros(0, "i8")
    codes = np.asarray(digests.take(pa.array(order)).dictionary_encode().indices).astype("i8")
    cuts = np.cumsum([len(s) for _, s in spots])[:-1]
    levels = [(on, c) for (on, _), c in zip(spots, np.split(codes, cuts))]
    trie = DoubleArrayTrie(levels, len(rows))

    place = np.zeros(len(trie.check), "i8")
    found = {"depth": [np.zeros(1, "i8")], "n_convs": [[copies.sum()]], "conv_id": [[first.min()]], "at": [np.full(1, -1)], "up": [np.zeros(1, "i8")], "end": [[0 if not lengths[0] else -1]]}
    state, n, edge = np.zeros(len(rows), "i8"), 1, [[0]]
    for d, ((on, c), (_, spot)) in enumerate(zip(levels, spots)):
        up = state[on]
        state[on] = to = trie.walk(up, c)
        heads = np.flatnonzero(np.concatenate([[True], to[1:] != to[:-1]]))
        place[to[heads]] = n + np.arange(len(heads))
        for name, values in (("depth", np.full(len(heads), d + 1)), ("n_convs", np.add.reduceat(copies[on], heads)), ("conv_id", np.minimum.reduceat(first[on], heads)), ("at", spot[heads]), ("up", place[up[heads]]), ("end", np.where(lengths[on[heads]] == d + 1, on[heads], -1))):
            found[name].append(values)
        edge.append([n + i for i, row in ((0, 0), (len(heads) - 1, len(rows) - 1)) if lengths[row] > d])
        n += len(heads)
    depth, n_convs, conv_id, at, up, end = (np.concatenate(v) for v in found.values())

    inner = np.ones(n, bool)
    inner[np.concatenate(edge).astype("i8")] = False
    n_chars = np.where(at < 0, 0, chars[at]) if len(chars) else np.zeros(n, "i8")
    children = np.bincount(up[1:][inner[1:]], minlength=n)
    leaves, saved = (inner & (children == 0)).astype("i8"), np.where(inner, (n_convs - 1) * n_chars, 0)
    for low, high in reversed(list(zip(np.searchsorted(depth, np.arange(1, depth[-1] + 1)), np.searchsorted(depth, np.arange(1, depth[-1] + 1), "right")))):
        own = low + np.flatnonzero(inner[low:high])
        np.add.at(leaves, up[own], leaves[own])
        np.add.at(saved, up[own], saved[own])

    keys: dict[int, bytes] = {0: hashlib.md5(b"").digest()}
    for row in {0, len(rows) - 1}:
        node, digest = 0, hashlib.md5()
        for d in range(lengths[row]):
            spot = starts[row] + d
            digest.update(raw[spot * WIDTH : (spot + 1) * WIDTH])
            keys[int(edge[d + 1][0 if row == 0 else -1])] = digest.copy().digest()
    key = [keys.get(i) for i in range(n)]
    parent = [None, *(key[p] for p in up[1:].tolist())]
    return {
        "conv_id": conv_id, "depth": depth, "n_convs": n_convs, "n_children": children, "n_leaves": leaves, "saved_tokens": saved, "n_chars": n_chars,
        "parent_conv_id": pa.array(conv_id[up], mask=np.asarray([k is not None for k in parent]) | (depth == 0)),
        "turn_id": [None, *(raw[a * WIDTH : (a + 1) * WIDTH] for a in at[1:].tolist())], "ends": [None if e < 0 else rows[e][4] for e in end.tolist()], "node_key": key, "parent_key": parent,
    }


def _subtree_sums(nodes: DataFrame, values: list[str]) -> DataFrame:
    """Add every node's ``values`` to all its ancestors, doubling the distance covered in each round."""
    nodes = stored(nodes.withColumn("up", F.col("parent_key")), "trie-edges")
    while nodes.where("up is not null").limit(1).count():
        gained = nodes.where("up is not null").groupBy(F.col("up").alias("to")).agg(*(F.sum(v).alias(f"more_{v}") for v in values))
        higher = nodes.select(F.col("node_key").alias("via"), F.col("up").alias("next_up"))
        joined = nodes.join(gained, F.col("node_key") == F.col("to"), "left").join(higher, F.col("up") == F.col("via"), "left")
        sums = [(F.col(v) + F.coalesce(f"more_{v}", F.lit(0))).alias(v) for v in values]
        nodes = stored(joined.select(*(c for c in nodes.columns if c not in (*values, "up")), *sums, F.col("next_up").alias("up")), "trie-edges")
    return nodes.drop("up")


def prefix_nodes(sequences: DataFrame, shard_turns: int = 1 << 18) -> DataFrame:
    """One row per distinct beginning of the conversations in ``sequences`` (see ``turn_sequences``), the empty one included.

    ``conv_id`` (smallest member) and ``depth`` name a node; further ``parent_conv_id`` (null for the root), ``n_convs``,
    ``n_children``, ``n_leaves`` (childless nodes in its subtree), ``saved_tokens`` (characters that need no second computation
    in its subtree), ``ends_sha256`` of the sorted ids of conversations that end there, and ``turn_id`` of its last turn.
    Conversations without turns are members of the root; an empty table gives no rows.
    """
    path = F.unhex(F.array_join(F.transform("turns", lambda t: F.hex(t.turn_id)), ""))
    rows = sequences.select("conv_id", path.alias("path"), F.col("turns.n_chars").alias("chars"), F.floor(F.col("conv_id") / ID_RUN).alias("run"))
    runs = rows.groupBy("path", "chars", "run").agg(F.sort_array(F.collect_list("conv_id")).alias("ids"))
    ordered = runs.repartitionByRange("path").sortWithinPartitions("path", "run").select("path", "chars", "ids")
    types = {"long": pa.int64(), "binary": pa.binary()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[bytes, list[int], int, int, bytes]] = []
        n_turns, path, chars, n, first, digest = 0, None, [], 0, 0, hashlib.sha256()

        def shard() -> pa.RecordBatch:
            out = shard_nodes(held)
            return pa.RecordBatch.from_arrays([v if isinstance(v := out[c], pa.Array) else pa.array(v, types[t]) for c, t in FIELDS], names=[c for c, _ in FIELDS])

        for batch in batches:
            for new, new_chars, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if new != path:
                    if path is not None:
                        held.append((path, chars, n, first, digest.digest()))
                        n_turns += 1 + len(chars)
                    if n_turns >= shard_turns:
                        yield shard()
                        held, n_turns = [], 0
                    path, chars, n, first, digest = new, new_chars, 0, ids[0], hashlib.sha256()
                digest.update(("," * (n > 0) + ",".join(map(str, ids))).encode())
                n += len(ids)
        if path is not None:
            held.append((path, chars, n, first, digest.digest()))
            yield shard()

    nodes = stored(ordered.mapInArrow(run, ", ".join(f"{c} {t}" for c, t in FIELDS)), "trie-nodes")
    sums, same = ["n_convs", "n_children", "n_leaves", "saved_tokens"], ["depth", "n_chars", "turn_id", "ends", "parent_key"]
    edges = nodes.where("node_key is not null").groupBy("node_key").agg(F.min("conv_id").alias("conv_id"), *(F.sum(c).alias(c) for c in sums), *(F.max(c).alias(c) for c in same))
    kids = edges.where("parent_key is not null").groupBy(F.col("parent_key").alias("of")).agg(F.count("*").alias("kids"))
    edges = edges.join(kids, F.col("node_key") == F.col("of"), "left").withColumn("n_children", F.col("n_children") + F.coalesce("kids", F.lit(0))).drop("of", "kids")
    edges = edges.withColumn("n_leaves", F.col("n_leaves") + (F.col("n_children") == 0).cast("long")).withColumn("saved_tokens", F.col("saved_tokens") + (F.col("n_convs") - 1) * F.col("n_chars"))
    edges = _subtree_sums(edges, ["n_leaves", "saved_tokens"])

    ends = F.coalesce(F.lower(F.hex("ends")), F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256")
    out = ["conv_id", "depth", "parent_conv_id", *sums, ends, "turn_id"]
    inner = nodes.where("node_key is null")
    named = broadcast_if_small(edges.select(F.col("node_key").alias("edge_key"), F.col("conv_id").alias("edge_conv")))
    below = inner.where("parent_key is not null").drop("parent_conv_id", "node_key").unionByName(edges.drop("node_key"))
    below = below.join(named, F.col("parent_key") == F.col("edge_key"), "left").withColumnRenamed("edge_conv", "parent_conv_id")
    return inner.where("parent_key is null").select(out).unionByName(below.select(out))
