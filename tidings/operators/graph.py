"""Iterative graph algorithms on edge DataFrames: connected components, cores and weighted PageRank.

Both iterate joins and aggregates until a fixed point. Every few rounds the state is written
with ``DataFrame.checkpoint`` (reliable, into ``spark.checkpoint.dir``) to cut the growing
lineage, so a lost executor recomputes at most a few rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidings.session import checkpoint_root


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst", max_rounds: int = 100) -> DataFrame:
    """``(node, component)`` with component = the smallest node id of its connected component.

    Min-label propagation with pointer jumping: each round a node takes the smallest label
    among itself and its neighbours, then the label of its label. Only nodes on some edge
    appear. Rounds stop when no label changes; labels that still change after ``max_rounds``
    raise an error.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    und = edges.select(F.col(src).alias("a"), F.col(dst).alias("b"))
    und = und.unionByName(und.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    labels = und.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("label")).withColumnRenamed("a", "node")
    labels = labels.checkpoint()
    for _ in range(max_rounds):
        via_edges = und.join(labels.withColumnRenamed("node", "b"), "b").groupBy("a").agg(F.min("label").alias("n_label"))
        step = labels.join(via_edges.withColumnRenamed("a", "node"), "node", "left").select(
            "node", F.least("label", F.coalesce("n_label", "label")).alias("label")
        )
        jumped = step.alias("s").join(step.alias("t"), F.col("s.label") == F.col("t.node"), "left").select(
            F.col("s.node").alias("node"), F.least(F.col("s.label"), F.coalesce(F.col("t.label"), F.col("s.label"))).alias("label")
        )
        jumped = jumped.checkpoint()
        changed = jumped.join(labels.withColumnRenamed("label", "old"), "node").where(F.col("label") != F.col("old")).limit(1).count()
        labels = jumped
        if changed == 0:
            return labels.select("node", F.col("label").alias("component"))
    raise RuntimeError(f"components have not settled after {max_rounds} rounds")


def core_numbers(edges: DataFrame, src: str = "src", dst: str = "dst", max_rounds: int = 1_000) -> DataFrame:
    """``(node, n_neighbours, core)``: the largest k for which a node keeps k neighbours in a set of such nodes.

    Direction and repeats of edges don't matter, loops are ignored. Every node starts with its number of
    neighbours and takes, round by round, the largest k that k of its neighbours reach; the values only
    fall and settle at the core numbers. A round counts neighbours by value, so a hub needs one row
    per value instead of one per neighbour.
    """
    checkpoint_root(edges.sparkSession)
    one_way = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where("a != b")
    und = one_way.unionByName(one_way.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    cores = und.groupBy(F.col("a").alias("node")).agg(F.count(F.lit(1)).alias("n_neighbours")).withColumn("core", F.col("n_neighbours")).checkpoint()
    reach = Window.partitionBy("node").orderBy(F.desc("value")).rowsBetween(Window.unboundedPreceding, 0)
    for _ in range(max_rounds):
        of_b = cores.select(F.col("node").alias("b"), F.col("core").alias("value"))
        counts = und.join(of_b, "b").groupBy(F.col("a").alias("node"), "value").agg(F.count(F.lit(1)).alias("n"))
        reached = counts.select("node", F.least("value", F.sum("n").over(reach)).alias("k")).groupBy("node").agg(F.max("k").alias("k"))
        new = cores.join(reached, "node").select("node", "n_neighbours", F.least("core", "k").alias("core"), (F.col("k") < F.col("core")).alias("fell")).checkpoint()
        cores = new.drop("fell")
        if new.where("fell").isEmpty():
            return cores
    raise RuntimeError(f"core numbers have not settled after {max_rounds} rounds")


def pagerank(
    edges: DataFrame,
    src: str = "src",
    dst: str = "dst",
    weight: str = "weight",
    damping: float = 0.85,
    tol: float = 5e-8,
    max_rounds: int = 400,
    check_every: int = 3,
) -> DataFrame:
    """``(node, rank)``: weighted PageRank with dangling mass spread evenly; ranks sum to 1.

    rank(v) = (1 - d) / N + d * (sum over in-edges of rank(u) * w(u, v) / out_weight(u)
    + dangling / N). The rounds solve x = (1 - d) / N + d * P'x, in which dangling nodes
    simply pass nothing on; its solution normalised to sum 1 is exactly that PageRank, so no
    round needs a global sum. Nodes without outgoing edges pass nothing on, so the rounds leave
    them out and one last step ranks all nodes. Every ``check_every`` rounds the state is
    checkpointed (short plans keep each round's planning cheap) and the largest relative change
    of the last round is compared with ``tol``. The error left after a round that changed by at
    most ``tol`` is below ``tol * d / (1 - d)``, under 3e-7 relative with the defaults.
    """
    checkpoint_root(edges.sparkSession)
    e = edges.groupBy(F.col(src).alias("u"), F.col(dst).alias("v")).agg(F.sum(weight).cast("double").alias("w"))
    e = e.join(e.groupBy("u").agg(F.sum("w").alias("ow")), "u").select("u", "v", (F.col("w") / F.col("ow")).alias("p")).checkpoint()
    senders = e.select("u").distinct()
    nodes = senders.union(e.select("v")).distinct().withColumnRenamed("u", "node")
    n = nodes.count()
    if n == 0:
        return nodes.withColumn("rank", F.lit(None).cast("double"))
    base = (1.0 - damping) / n

    def loops(of: DataFrame) -> DataFrame:
        """Zero-weight loops, so that one aggregate gives every node a rank."""
        name = of.columns[0]
        return of.select(F.col(name).alias("u"), F.col(name).alias("v"), F.lit(0.0).alias("p"))

    def step(links: DataFrame, x: DataFrame) -> DataFrame:
        inflow = links.join(x.withColumnRenamed("node", "u"), "u", "left").groupBy(F.col("v").alias("node"))
        return inflow.agg((F.lit(base) + F.lit(damping) * F.sum(F.coalesce("x", F.lit(0.0)) * F.col("p"))).alias("x"))

    core = e.join(senders.select(F.col("u").alias("v")), "v", "left_semi").select("u", "v", "p").unionByName(loops(senders)).checkpoint()
    x = senders.select(F.col("u").alias("node"), F.lit(1.0 / n).alias("x"))
    for i in range(1, max_rounds + 1):
        new = step(core, x)
        if i % check_every == 0 or i == max_rounds:
            new = new.checkpoint()
            change = F.max(F.abs(F.col("x") - F.col("_old")) / F.col("_old"))
            delta = new.join(x.withColumnRenamed("x", "_old"), "node").agg(change).collect()[0][0]
            x = new
            if delta < tol:
                break
        else:
            x = new
    else:
        raise RuntimeError(f"ranks still change by more than {tol} after {max_rounds} rounds")
    x = step(e.unionByName(loops(nodes)), x).checkpoint()
    total = x.agg(F.sum("x")).collect()[0][0]
    return x.select("node", (F.col("x") / F.lit(total)).alias("rank"))
