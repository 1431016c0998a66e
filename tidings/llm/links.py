"""Finding all links inside groups of any size, and the classes that links make.

Candidates for a link share a group. A large group is cut into chunks, and every pair of chunks
is a task of its own, so no task holds more than two chunks. A task returns per node how many
links it found and one node it is connected with: rows grow with the nodes, not with the pairs.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings.llm.common import stored
from tidings.operators.graph import connected_components

LINKS = "node long, links long, root long"


def chunk_pairs(rows: DataFrame, key: str, node: str, most: int) -> DataFrame:
    """``rows`` of groups with two or more rows, once per pair of chunks ``(left, right)`` that needs them.

    Adds ``chunk, left, right``; group by ``key, left, right`` to see at most two chunks of about ``most`` rows.
    """
    sizes = rows.groupBy(F.col(key).alias("_key")).agg(F.count("*").alias("_n")).where("_n > 1")
    return spread_pairs(rows.join(sizes, F.col(key) == F.col("_key")), F.ceil(F.col("_n") / most), node).drop("_key", "_n")


def spread_pairs(rows: DataFrame, chunks: Column, node: str) -> DataFrame:
    """``rows`` dealt by ``node`` to ``chunks`` chunks of their group, once per pair of chunks ``(left, right)`` that needs them."""
    out = rows.withColumn("chunk", F.pmod(F.xxhash64(node), chunks))
    out = out.withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), chunks - 1)))
    return out.withColumns({"left": F.least("chunk", "_other"), "right": F.greatest("chunk", "_other")}).drop("_other")


class Links:
    """Links found in one task: counts per node and a union of connected nodes."""

    def __init__(self, nodes: np.ndarray, copies: np.ndarray):
        self.nodes, self.copies = nodes, copies
        self.links = np.zeros(len(nodes), "i8")
        self.parent = list(range(len(nodes)))

    def root(self, i: int) -> int:
        while self.parent[i] != i:
            self.parent[i] = self.parent[self.parent[i]]
            i = self.parent[i]
        return i

    def add(self, i: int, others: np.ndarray) -> None:
        """Link node ``i`` with each of ``others`` (positions, none linked with ``i`` before)."""
        self.links[i] += self.copies[others].sum()
        self.links[others] += self.copies[i]
        for j in others.tolist():
            a, b = self.root(i), self.root(j)
            if a != b:
                a, b = (a, b) if self.nodes[a] < self.nodes[b] else (b, a)
                self.parent[b] = a

    def table(self):
        import pyarrow as pa

        at = np.flatnonzero(self.links)
        roots = np.asarray([self.nodes[self.root(i)] for i in at.tolist()], "i8")
        return pa.table({"node": pa.array(self.nodes[at], pa.int64()), "links": pa.array(self.links[at]), "root": pa.array(roots, pa.int64())})


def classes(found: DataFrame) -> DataFrame:
    """``node, links, component`` from the rows of all tasks; component is the smallest connected node."""
    found = stored(found, "links")
    component = connected_components(found.where("node != root").select("node", "root").distinct(), "node", "root")
    total = found.groupBy("node").agg(F.sum("links").alias("links"))
    return total.join(component.withColumnRenamed("node", "_node"), F.col("node") == F.col("_node"), "left").select("node", "links", F.coalesce("component", "node").alias("component"))
