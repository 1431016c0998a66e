"""Similarity join of documents on word n-grams, with Bayesian pruning of candidates.

Equal n-gram sets are joined by a digest. Different ones become candidates if they share a band of
MinHash values. Candidates compare further MinHash values a few at a time, and a pair is dropped
as soon as the probability that its Jaccard similarity reaches the threshold, given the
values equal so far, falls below a tolerance. Only documents that the remaining pairs connect
exchange their texts, and their similarity is computed exactly.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.functions.plan import shuffled
from tidings.llm.common import map_arrow, stored
from tidings.llm.links import LINKS, Links, chunk_pairs, classes, spread_pairs
from tidings.operators.graph import connected_components

STEP, STEPS = 16, 4  # MinHash values compared at a time, and how often
_MIX = np.uint64(0x9E3779B97F4A7C15)


def shingles(text: str | None, n: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the runs of ``n`` lower-cased words; shorter texts are one run."""
    from xxhash import xxh3_64_intdigest

    words = (text or "").lower().split()
    if not words:
        return np.empty(0, "u8")
    h = np.fromiter(map(xxh3_64_intdigest, words), "u8", len(words))
    size = min(n, len(h))
    run = np.zeros(len(h) - size + 1, "u8")
    for i in range(size):
        run = run * _MIX + h[i : len(h) - size + i + 1]
    run ^= run >> np.uint64(31)
    return np.unique(run * _MIX)


@lru_cache(maxsize=8)
def _seeds(k: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    draw = np.random.default_rng(seed)
    return draw.integers(0, 1 << 32, (k, 1), "u4") | np.uint32(1), draw.integers(0, 1 << 32, (k, 1), "u4")


def minhash(hashes: np.ndarray, k: int, seed: int) -> np.ndarray:
    """``k`` MinHash values of a non-empty set."""
    a, b = _seeds(k, seed)
    out = np.full(k, 0xFFFFFFFF, "u4")
    x = (hashes >> np.uint64(32)).astype("u4")
    for i in range(0, len(x), 2_000):
        np.minimum(out, (a * x[i : i + 2_000] + b).min(1), out=out)
    return out


def fewest_equal(n: int, threshold: float, tolerance: float) -> int:
    """The fewest of ``n`` equal MinHash values with which a pair may still reach ``threshold``.

    With a uniform prior the similarity after m equal values is Beta(m + 1, n - m + 1), and it
    reaches t with the probability that at most m of n + 1 draws of chance t succeed.
    """
    total = 0.0
    for m in range(n + 1):
        total += math.comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        if total >= tolerance:
            return m
    return n


class Candidates:
    """Pairs of sets that may reach ``threshold``, judged by the last byte of each further MinHash value.

    Equal values have equal bytes, so bytes instead of values never drop a pair too early.
    """

    def __init__(self, marks: list[bytes], size: np.ndarray, threshold: float, tolerance: float):
        self.marks = np.frombuffer(b"".join(marks), "u1").reshape(-1, STEP * STEPS)
        self.size, self.threshold = size, threshold
        self.need = [fewest_equal(STEP * (s + 1), threshold, tolerance) for s in range(STEPS)]

    def remaining(self, one: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Positions of the pairs ``one[k], other[k]`` that no comparison drops."""
        a, b = self.size[one], self.size[other]
        at = np.flatnonzero(np.minimum(a, b) >= self.threshold * np.maximum(a, b))
        equal = np.zeros(len(at), "i8")
        for s, need in enumerate(self.need):
            part = slice(s * STEP, (s + 1) * STEP)
            equal += (self.marks[one[at], part] == self.marks[other[at], part]).sum(1)
            keep = equal >= need
            at, equal = at[keep], equal[keep]
        return at


def connected_in_buckets(bucket: np.ndarray, candidates: Candidates) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of positions that connect all remaining candidates of each bucket; ``bucket`` is sorted.

    Members that are connected already are not compared again, so near copies cost a comparison
    each and give a pair each, however many they are.
    """
    n = len(bucket)
    before = np.flatnonzero(bucket[1:] == bucket[:-1])
    linked = before[candidates.remaining(before, before + 1)]
    one, other = [linked], [linked + 1]
    # Neighbours that differ leave a bucket of three or more in several parts.
    start = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]])
    joined = np.zeros(n, bool)
    joined[linked + 1] = True
    parts = np.add.reduceat((~joined).astype("i8"), start)
    size = np.diff(np.r_[start, n])
    for low, many in zip(start[(parts > 1) & (size > 2)].tolist(), size[(parts > 1) & (size > 2)].tolist()):
        part = np.cumsum(~joined[low : low + many])
        for i in range(many - 1):
            at = i + 1 + np.flatnonzero(part[i + 1 :] != part[i])
            at = at[candidates.remaining(np.full(len(at), low + i), low + at)]
            if len(at):
                new = at[np.unique(part[at], return_index=True)[1]]
                one.append(np.full(len(new), low + i))
                other.append(low + new)
                part[np.isin(part, part[new])] = part[i]
    return np.concatenate(one), np.concatenate(other)


def similar_in_group(sets: list[np.ndarray], marks: list[bytes], nodes: np.ndarray, copies: np.ndarray, chunk: np.ndarray, threshold: float, tolerance: float) -> Links:
    """Links between the sets of one chunk, or between those of two chunks."""
    found = Links(nodes, copies)
    size = np.asarray(list(map(len, sets)))
    candidates = Candidates(marks, size, threshold, tolerance)
    flat = np.unique(np.concatenate(sets), return_inverse=True)[1]
    start = np.cumsum(size) - size
    here = np.zeros(flat.max() + 1, bool)
    two = chunk.min() != chunk.max()
    for i in range(len(sets) - 1):
        at = np.arange(i + 1, len(sets))
        if two:
            at = at[chunk[at] != chunk[i]]
        at = at[candidates.remaining(np.full(len(at), i), at)]
        if len(at):
            own = flat[start[i] : start[i] + size[i]]
            here[own] = True
            ends = np.cumsum(size[at])
            taken = np.arange(ends[-1]) + np.repeat(start[at] - ends + size[at], size[at])
            both = np.add.reduceat(here[flat[taken]].astype("i8"), ends - size[at])
            here[own] = False
            found.add(i, at[both / (size[i] + size[at] - both) >= threshold])
    return found


def banded(sets: DataFrame) -> DataFrame:
    """``node, band, n, marks, size``: the sets that share a band with others, once per band, with its number of sets."""
    keys = sets.where("first is not null").select("node", F.explode("bands").alias("band"))
    # Near copies share many bands; of bands with the same members one is enough.
    buckets = keys.groupBy("band").agg(F.count("*").alias("n"), F.min("node").alias("head"), F.bit_xor(F.xxhash64("node")).alias("all")).where("n > 1")
    buckets = buckets.groupBy("n", "head", "all").agg(F.min("band").alias("b_band"))
    shared = keys.join(shuffled(buckets.select("b_band", "n")), F.col("band") == F.col("b_band")).select(F.col("node").alias("k_node"), "band", "n")
    return shared.join(shuffled(sets.select("node", "marks", "size")), F.col("k_node") == F.col("node")).select("node", "band", "n", "marks", "size")


def similarity_classes(
    docs: DataFrame,
    threshold: float = 0.8,
    n: int = 5,
    tolerance: float = 1e-6,
    bands: int = 30,
    band_size: int = 5,
    chunk_rows: int = 1_000,
    bucket_rows: int = 4_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """``doc_id, class_id, n_links`` per row of ``docs``.

    ``n_links`` counts the other rows whose set of ``n``-word runs has a Jaccard similarity of at
    least ``threshold``; ``class_id`` is the smallest id reachable by such links, the row's own if
    it has none. With the default bands a pair at the threshold becomes no candidate with a
    chance below 1 in 100,000. Null texts and texts without words link with nothing.
    Repeated rows are copies of each other. A text found only under null ids is compared with its
    copies alone and has a null class. An empty table gives no rows; other columns are ignored.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))

    def prints(batch) -> dict:
        digests, keys, marks, sizes = [], [], [], []
        for text in batch.column(1).to_pylist():
            s = shingles(text, n)
            digests.append(hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None)
            marks.append(minhash(s, STEP * STEPS, 2).astype("u1").tobytes() if len(s) else None)
            sizes.append(len(s))
            if len(s):
                band = minhash(s, bands * band_size, 1).reshape(bands, band_size).astype("u8")
                h = np.arange(1, bands + 1, dtype="u8")
                for c in band.T:
                    h = (h ^ c) * _MIX
                    h ^= h >> np.uint64(29)
                keys.append(h.view("i8"))
            else:
                keys.append(None)
        return {"doc_id": batch.column(0), "digest": digests, "bands": keys, "marks": marks, "size": sizes}

    marked = stored(map_arrow(rows, prints, "doc_id long, digest binary, bands array<long>, marks binary, size long"), "ngram-prints")
    # One node per distinct set, named by its first document.
    sets = marked.where("digest is not null").groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"), *(F.first(c).alias(c) for c in ("bands", "marks", "size")))
    sets = stored(sets.withColumn("node", F.monotonically_increasing_id()), "ngram-sets")
    shared = spread_pairs(banded(sets), F.ceil(F.col("n") / bucket_rows), "node").select("node", F.xxhash64("band", "left", "right").alias("bucket"), "marks", "size")

    def connect(batches: Iterator) -> Iterator:
        import pyarrow as pa

        def edges(table):
            node, bucket, size = (table.column(c).to_numpy() for c in ("node", "bucket", "size"))
            one, other = connected_in_buckets(bucket, Candidates(table.column("marks").to_pylist(), size, threshold, tolerance))
            return pa.RecordBatch.from_arrays([pa.array(node[one], pa.int64()), pa.array(node[other], pa.int64())], names=["src", "dst"])

        held = None
        for batch in batches:
            held = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
            bucket = held.column("bucket").to_numpy()
            # The last bucket may go on in the next batch.
            whole = int(np.searchsorted(bucket, bucket[-1])) if len(bucket) else 0
            if whole:
                yield edges(held.slice(0, whole))
                held = held.slice(whole)
        if held is not None and held.num_rows:
            yield edges(held)

    likely = shared.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(connect, "src long, dst long")
    groups = connected_components(stored(likely.distinct(), "ngram-likely"))
    members = groups.join(sets.select(F.col("node").alias("s_node"), "first", "copies", "digest", "marks"), F.col("node") == F.col("s_node"))
    members = members.select("node", "component", "first", "copies", "digest", "marks").join(rows, F.col("first") == F.col("doc_id"))
    cells = chunk_pairs(members.select("node", "component", "copies", "digest", "marks", "text").dropDuplicates(["node", "digest", "text"]), "component", "node", chunk_rows)

    def compare(table):
        own: dict[int, tuple] = {}
        for node, copies, digest, marks, text, chunk in zip(*(table.column(c).to_pylist() for c in ("node", "copies", "digest", "marks", "text", "chunk"))):
            s = shingles(text, n)
            # An id that repeats brings other texts along.
            if node not in own and len(s) and hashlib.blake2b(s.tobytes(), digest_size=16).digest() == digest:
                own[node] = (s, copies, chunk, marks)
        if len(own) < 2:
            return Links(np.empty(0, "i8"), np.empty(0, "i8")).table()
        nodes = np.asarray(sorted(own), "i8")
        found = [own[x] for x in nodes.tolist()]
        two = table.column("left")[0].as_py() != table.column("right")[0].as_py()
        chunk = np.asarray([f[2] for f in found])
        if two and chunk.min() == chunk.max():
            return Links(np.empty(0, "i8"), np.empty(0, "i8")).table()
        return similar_in_group([f[0] for f in found], [f[3] for f in found], nodes, np.asarray([f[1] for f in found]), chunk, threshold, tolerance).table()

    linked = classes(cells.groupBy("component", "left", "right").applyInArrow(compare, LINKS)).withColumnRenamed("node", "l_node")
    named = sets.select("node", "digest", "first", "copies").join(linked, F.col("node") == F.col("l_node"), "left")
    named = named.select("digest", "first", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "node").alias("component"))
    smallest = named.groupBy(F.col("component").alias("c")).agg(F.min("first").alias("class_id"))
    named = named.join(smallest, F.col("component") == F.col("c")).select(F.col("digest").alias("n_digest"), "class_id", "n_links")
    return marked.join(named, F.col("digest") == F.col("n_digest"), "left").select(
        "doc_id", F.when(F.col("digest").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links")
    )
