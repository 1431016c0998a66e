"""Exact nearest binary codes by multi-index hashing with growing radii.

Two codes that differ in d bits differ in at most d / m bits in one of m segments. Each block of
the index keeps a table per segment. A query looks up its segments, then their neighbours at one
flipped bit, two, and so on; after radius r every code within m (r + 1) - 1 bits has been seen, so
the search ends when the k-th distance found lies within that bound.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEGMENTS, BITS = 4, 16


def sign_code(vector: Column) -> Column:
    """64-bit code of a vector's first 64 signs; null if it has fewer parts or a null or non-finite one."""
    v = F.slice(vector.cast("array<double>"), 1, 64)
    sound = (F.size(v) == 64) & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    bits = F.transform(v, lambda x, i: F.when(x >= 0, F.call_function("shiftleft", F.lit(1).cast("long"), i)).otherwise(F.lit(0).cast("long")))
    return F.when(sound, F.aggregate(bits, F.lit(0).cast("long"), lambda a, b: a.bitwiseOR(b)))


@lru_cache(maxsize=BITS + 1)
def flips(radius: int) -> np.ndarray:
    """All 16-bit masks with ``radius`` bits."""
    return np.asarray([sum(1 << b for b in c) for c in combinations(range(BITS), radius)], "i8")


class CodeIndex:
    """Segment tables over the distinct codes of one block; each code keeps its smallest ids."""

    def __init__(self, ids: np.ndarray, codes: np.ndarray):
        order = np.lexsort((ids, codes))
        self.ids = ids[order]
        self.codes, self.first, self.many = np.unique(codes[order], return_index=True, return_counts=True)
        self.tables = []
        for s in range(SEGMENTS):
            part = self._segment(self.codes, s)
            by = np.argsort(part, kind="stable")
            self.tables.append((by, np.searchsorted(part[by], np.arange((1 << BITS) + 1))))

    @staticmethod
    def _segment(codes, s: int):
        return ((codes >> np.uint64(BITS * s)) & np.uint64((1 << BITS) - 1)).astype("i8")

    def search(self, code: np.uint64, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and distances of the ``k`` nearest codes; equal distances in the order of ids."""
        k = min(k, len(self.ids))
        seen = np.empty(0, "i8")
        for radius in range(BITS + 1):
            new = [seen]
            for s, (by, start) in enumerate(self.tables):
                key = flips(radius) ^ int(self._segment(code, s))
                low, many = start[key], start[key + 1] - start[key]
                ends = np.cumsum(many)
                new.append(by[np.arange(ends[-1]) + np.repeat(low - ends + many, many)])
            seen = np.unique(np.concatenate(new))
            distance = np.bitwise_count(self.codes[seen] ^ code).astype("i8")
            reached = np.cumsum(np.bincount(distance, self.many[seen], 65))
            last = int(np.searchsorted(reached, k))
            if last <= SEGMENTS * (radius + 1) - 1 or len(seen) == len(self.codes):
                break
        near = distance <= last
        seen, distance = seen[near], distance[near]
        take = np.minimum(self.many[seen], k)
        ends = np.cumsum(take)
        ids = self.ids[np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.first[seen] - ends + take, take)]
        distance = np.repeat(distance, take)
        best = np.lexsort((ids, distance))[:k]
        return ids[best], distance[best]


def nearest_codes(index: DataFrame, queries: DataFrame, k: int = 10, block_rows: int = 200_000, query_rows: int = 500) -> DataFrame:
    """``query_id, rank, vec_id, distance``: the ``k`` nearest other rows of ``index`` per distinct query id.

    Both tables are ``vec_id, code``. Equal distances rank by id. Rows with a null id or code are
    neither searched nor found; a query's own id is left out; repeated rows count once; an index
    with fewer rows gives fewer results and an empty one none. Queries and index meet in blocks of
    bounded size, each block answers exactly, and the blocks' answers are merged.
    """
    sound = "vec_id is not null and code is not null"
    index, queries = index.where(sound).select("vec_id", "code").distinct(), queries.where(sound).select("vec_id", "code").dropDuplicates(["vec_id"])
    blocks = max(1, -(-index.count() // block_rows))
    parts = max(1, -(-queries.count() // query_rows))
    spread = lambda n, salt: F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.lit(n))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    left = index.select("vec_id", "code", F.lit(False).alias("query"), spread(blocks, 1).alias("block"), every(parts).alias("part"))
    right = queries.select("vec_id", "code", F.lit(True).alias("query"), every(blocks).alias("block"), spread(parts, 2).alias("part"))

    def search(table):
        import pyarrow as pa

        ids, codes = table.column("vec_id").to_numpy(), table.column("code").to_numpy().view("u8")
        query = np.asarray(table.column("query").to_pylist(), bool)
        out: list[tuple[int, int, int]] = []
        if not query.all():
            tables = CodeIndex(ids[~query], codes[~query])
            for q, code in zip(ids[query].tolist(), codes[query]):
                found, distance = tables.search(code, k + 1)
                out += [(q, i, d) for i, d in zip(found.tolist(), distance.tolist()) if i != q][:k]
        cols = list(zip(*out)) or [[], [], []]
        return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(("query_id", "vec_id", "distance"), cols)})

    found = left.unionByName(right).groupBy("block", "part").applyInArrow(search, "query_id long, vec_id long, distance long")
    best = F.slice(F.array_sort(F.collect_list(F.struct("distance", "vec_id"))), 1, k)
    ranked = found.groupBy("query_id").agg(best.alias("best")).select("query_id", F.posexplode("best").alias("rank", "hit"))
    return ranked.select("query_id", (F.col("rank") + 1).alias("rank"), F.col("hit.vec_id").alias("vec_id"), F.col("hit.distance").cast("int").alias("distance"))
