"""Near-duplicate vectors by counting collisions in one-dimensional projections.

Near vectors are near in every projection. Coarse cells of a few projections, laid out several
times, bring likely neighbours together. Inside a cell the vectors are sorted by many more
projections; for each vector those inside a window around it collide, and pairs that collide as
often as near pairs almost surely do are verified by their exact cosine.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.llm.common import map_arrow, stored
from tidings.llm.links import LINKS, Links, chunk_pairs, classes

PROJECTIONS, WINDOW = 24, 1.3  # the window in standard deviations of a near pair's distance


def _normal(x: float) -> float:
    return 0.5 * (1 + math.erf(x / math.sqrt(2)))


def fewest_collisions(recall: float) -> int:
    """The largest count that near pairs at the threshold reach with probability ``recall``."""
    p, missed = 2 * _normal(WINDOW) - 1, 0.0
    for count in range(PROJECTIONS + 1):
        missed += math.comb(PROJECTIONS, count) * p**count * (1 - p) ** (PROJECTIONS - count)
        if missed > 1 - recall:
            return count
    return PROJECTIONS


def layout(n: int, cell_rows: int = 200, recall: float = 0.999) -> tuple[int, int]:
    """Projections per cell and number of layouts: cells stay small as ``n`` grows, more layouts keep the recall."""
    # Cells are four near deviations wide: a near pair shares one with probability 0.8, a far pair with about 0.25.
    depth = max(1, math.ceil(math.log(max(n / cell_rows, 1)) / math.log(4)))
    return depth, math.ceil(math.log(1 - recall) / math.log(1 - 0.8**depth))


def link_vectors(vectors: DataFrame, threshold: float = 0.98, recall: float = 0.9999, chunk_rows: int = 1_000, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """``vec_id, n_links, component_id, kept`` per row of ``vectors``.

    Rows link if their labels are equal and not null and their cosine in double precision is at
    least ``threshold``. ``n_links`` counts the other rows linked directly, ``component_id`` is
    the smallest id reachable, ``kept`` marks the row with that id. Vectors that are null, empty,
    zero or hold null or non-finite parts, and rows with a null id, link with nothing.
    Vectors of different lengths never link. Repeated rows are copies of each other; an empty
    table gives no rows; other columns are ignored.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("v"), F.col(label_col).cast("string").alias("label"))
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("v") > 0)
    usable &= F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
    # Equal vectors are one node; adding 0 makes the two zeros equal.
    same = rows.where(usable).select("vec_id", "label", F.transform("v", lambda x: x + F.lit(0.0)).alias("v")).groupBy("label", "v")
    nodes = stored(same.agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")), "vector-nodes")
    largest = nodes.groupBy("label").count().agg(F.max("count")).collect()[0][0] or 0
    depth, layouts = layout(largest)
    # Length of the difference of two unit vectors at the threshold.
    apart = math.sqrt(2 - 2 * threshold)

    def place(batch) -> dict:
        out = {"node": [], "copies": [], "v": [], "cells": []}
        labels = batch.column(1).to_pylist()
        values = batch.column(2).to_pylist()
        for i, (label, v) in enumerate(zip(labels, values)):
            x = np.asarray(v)
            x = x / np.abs(x).max()
            x = x / np.sqrt(x @ x)
            draw = np.random.default_rng((7, len(x)))
            width = 4 * apart / math.sqrt(len(x))
            lines = draw.standard_normal((layouts, depth, len(x))) if i == 0 or len(values[i - 1]) != len(x) else lines  # noqa
            shift = np.linspace(0, width, layouts, endpoint=False)[:, None]
            unit = lines / np.linalg.norm(lines, axis=2, keepdims=True)
            cell = np.floor((unit @ x + shift) / width).astype("i8")
            out["cells"].append([f"{label}|{len(x)}|{t}|" + ",".join(map(str, c)) for t, c in enumerate(cell.tolist())])
            out["v"].append(x)
        return out | {"node": batch.column(0), "copies": batch.column(3)}

    placed = map_arrow(nodes.select("node", "label", "v", "copies"), place, "node long, copies long, v array<double>, cells array<string>")
    cells = placed.select("node", "copies", "v", "cells", F.posexplode("cells").alias("layout", "cell"))
    need = fewest_collisions(recall)

    def compare(table):
        node, copies, chunk = (table.column(c).to_numpy() for c in ("node", "copies", "chunk"))
        x = np.asarray(table.column("v").combine_chunks().flatten()).reshape(len(node), -1)
        found, n = Links(node, copies), len(node)
        lines = np.random.default_rng((11, x.shape[1])).standard_normal((PROJECTIONS, x.shape[1]))
        at = x @ (lines / np.linalg.norm(lines, axis=1, keepdims=True)).T
        reach = WINDOW * apart / math.sqrt(x.shape[1])
        hits = np.zeros(n * n, "u1")
        for p in at.T:
            order = np.argsort(p)
            sorted_ = p[order]
            first = np.arange(n) + 1
            many = np.maximum(np.searchsorted(sorted_, sorted_ + reach, "right") - first, 0)
            ends = np.cumsum(many)
            other = order[np.arange(ends[-1]) + np.repeat(first - ends + many, many)]
            one = np.repeat(order, many)
            hits[np.minimum(one, other) * n + np.maximum(one, other)] += 1
        i, j = np.divmod(np.flatnonzero(hits >= need), n)
        if table.column("left")[0].as_py() != table.column("right")[0].as_py():
            i, j = i[chunk[i] != chunk[j]], j[chunk[i] != chunk[j]]
        # A pair counts in the first layout in which it shares a cell.
        t = table.column("layout")[0].as_py()
        if t and len(i):
            earlier = np.asarray(table.column("cells").combine_chunks().flatten().dictionary_encode().indices).reshape(n, -1)[:, :t]
            new = ~(earlier[i] == earlier[j]).any(1)
            i, j = i[new], j[new]
        for s in range(0, len(i), 100_000):
            a, b = i[s : s + 100_000], j[s : s + 100_000]
            near = np.einsum("ij,ij->i", x[a], x[b]) >= threshold
            a, b = a[near], b[near]
            for k in np.unique(a):
                found.add(int(k), b[a == k])
        return found.table()

    pairs = chunk_pairs(cells, "cell", "node", chunk_rows).groupBy("cell", "left", "right")
    linked = classes(pairs.applyInArrow(compare, LINKS)).withColumnRenamed("node", "l_node")
    known = nodes.join(linked, F.col("node") == F.col("l_node"), "left").select(
        F.col("label").alias("n_label"), F.col("v").alias("n_v"), (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links"), F.coalesce("component", "node").alias("component")
    )
    clean = rows.select("vec_id", F.when(usable, F.col("label")).alias("label"), F.when(usable, F.transform("v", lambda x: x + F.lit(0.0))).alias("v"))
    out = clean.join(known, (F.col("label") == F.col("n_label")) & (F.col("v") == F.col("n_v")), "left")
    component = F.coalesce("component", "vec_id")
    return out.select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"))
