"""Mixing sources to target weights with a proportionally fair block schedule.

Each source's documents form blocks. A source with share w of the slots may run its block k from
slot k / w on and must have run it by slot (k + 1) / w. For two sources, running every block in the middle of
that window meets all deadlines, and the block's slot is plain arithmetic. More sources are paired
up in a tree: groups of about equal weight share the slots of their parent in the same way. So no
schedule is walked or stored, weights are never rounded to a cycle, and the deviation from the targets
doesn't grow with the number of slots: half a block for two sources, about one block for any number.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from tidings.functions.plan import broadcast_if_small

ROWS_PER_BUCKET = 5_000
#: Weights become whole numbers with a sum of about 2 ** UNITS; places in the tree have two bits more.
UNITS = 40
BITS = UNITS + 2


def share_tree(weights: DataFrame) -> DataFrame:
    """``source, steps`` from ``source, weight``: the groups a source belongs to, from the smallest to all sources.

    Every step says how many units of its parent group's weight are the group's ``own``, how many there
    are in ``all``, and whether it is the ``later`` half. Sources stand on a line, heaviest first, each as
    long as its weight, which is halved again and again until every source stands alone.
    """
    total = weights.agg(F.sum("weight")).first()[0]
    size = F.greatest(F.lit(1), F.floor(F.col("weight") / F.lit(total) * F.lit(float(1 << UNITS)))).cast("long")
    sized = weights.select("source", size.alias("size")).withColumn("log", F.floor(F.log2("size")).cast("int"))
    # The line is summed up in stretches, so that no task handles all sources.
    stretch = [F.desc("log"), F.col("part")]
    sized = sized.withColumn("part", F.pmod(F.xxhash64("source"), F.lit(64)))
    stretches = sized.groupBy("log", "part").agg(F.sum("size").alias("n"))
    stretches = stretches.select(F.col("log").alias("s_log"), F.col("part").alias("s_part"), (F.sum("n").over(W.orderBy(*stretch)) - F.col("n")).alias("before"))
    inside = F.sum("size").over(W.partitionBy("log", "part").orderBy("source", "size").rowsBetween(W.unboundedPreceding, 0))
    placed = sized.withColumn("end", inside).join(F.broadcast(stretches), (F.col("log") == F.col("s_log")) & (F.col("part") == F.col("s_part")))
    placed = placed.select("source", "size", (2 * (F.col("before") + F.col("end")) - F.col("size")).alias("middle"), (BITS - F.col("log")).alias("depth"))
    groups = placed.select("source", "size", "middle", "depth", F.explode(F.sequence(F.lit(0), "depth")).alias("level"))
    groups = groups.withColumn("group", F.call_function("shiftright", F.col("middle"), F.lit(BITS) - F.col("level")))
    totals = groups.groupBy(F.col("level").alias("t_level"), F.col("group").alias("t_group")).agg(F.sum("size").alias("n"))
    known = groups.join(broadcast_if_small(totals), (F.col("level") == F.col("t_level")) & (F.col("group") == F.col("t_group")))
    path = known.groupBy("source").agg(F.array_sort(F.collect_list(F.struct("level", "group", "n"))).alias("path"))
    up = F.transform(
        F.sequence(F.size("path") - 1, F.lit(1), F.lit(-1)),
        lambda i: F.struct(F.get("path", i)["n"].alias("own"), F.get("path", i - 1)["n"].alias("all"), (F.get("path", i)["group"] % 2 == 1).alias("later")),
    )
    return path.select("source", F.filter(up, lambda s: s["own"] < s["all"]).alias("steps"))


def block_slot(steps: Column, block: Column) -> Column:
    """The slot of a source's ``block``: its place in each larger group in turn, in exact arithmetic."""

    def step(k: Column, s: Column) -> Column:
        middle, own = (2 * k + 1).cast("decimal(20,0)") * s["all"].cast("decimal(14,0)"), (2 * s["own"]).cast("decimal(15,0)")
        # The halves take complementary slots: one rounds up, the other down.
        return F.when(s["later"], F.call_function("div", middle, own)).otherwise(F.call_function("div", middle + own - 1, own) - 1)

    return F.aggregate(steps, block.cast("long"), step)


def mix_sources(
    docs: DataFrame,
    weights: DataFrame | None = None,
    smoothing: float = 0.5,
    block_rows: int = 16,
    id_col: str = "doc_id",
    source_col: str = "source",
) -> DataFrame:
    """``doc_id, source, block, slot, place`` per row: reading in order of slot and place mixes the sources.

    ``weights`` (``source, weight``, weights above 0) names the targets; by default a source's
    weight is its number of rows to the power of ``smoothing``, which lifts small sources. Until
    the first source runs out, every prefix of the slots is within about one block of the targets;
    then that source's slots stay empty and the others go on in proportion. No row is dropped or repeated. Inside a
    source the order is that of a hash of the id. Null sources form a source of their own, as do
    sources missing from ``weights`` (they get its smallest weight); repeated and null ids keep
    their rows; an empty table gives no rows; other columns are ignored.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).cast("string").alias("source"), F.xxhash64(F.col(id_col).cast("string")).alias("h"))
    # Ranks inside a source: counts per hash range give each range its first rank, so even a
    # source with most of the rows is ranked in many small pieces.
    sizes = rows.groupBy("source").agg(F.count("*").alias("n"))
    # At most about a thousand ranges per thousand sources for each five million rows.
    pieces = F.greatest(F.lit(1), F.ceil(F.col("n") / ROWS_PER_BUCKET)).cast("long")
    sizes = sizes.withColumn("pieces", pieces)
    width = F.shiftright(F.col("h"), 32) + F.lit(1 << 31)
    keyed = rows.join(broadcast_if_small(sizes.select(F.col("source").alias("s_source"), "pieces")), F.col("source").eqNullSafe(F.col("s_source"))).select(
        "doc_id", "source", "h", F.floor(width * F.col("pieces") / F.lit(float(1 << 32))).alias("piece")
    )
    starts = keyed.groupBy("source", "piece").agg(F.count("*").alias("n"))
    starts = starts.select("source", "piece", (F.sum("n").over(W.partitionBy("source").orderBy("piece")) - F.col("n")).alias("first"))
    rank = F.row_number().over(W.partitionBy("source", "piece").orderBy("h", "doc_id")) - 1
    ranked = keyed.withColumn("rank", rank).join(
        starts.select(F.col("source").alias("t_source"), F.col("piece").alias("t_piece"), "first"),
        F.col("source").eqNullSafe(F.col("t_source")) & (F.col("piece") == F.col("t_piece")),
    )
    nth = F.col("first") + F.col("rank")
    ranked = ranked.select("doc_id", "source", F.floor(nth / block_rows).alias("block"), (nth % block_rows).cast("int").alias("place"))

    if weights is None:
        targets = sizes.select("source", F.pow(F.col("n"), F.lit(smoothing)).alias("weight"))
    else:
        given = weights.groupBy(F.col("source").alias("w_source")).agg(F.max("weight").cast("double").alias("w"))
        least = given.agg(F.min("w")).first()[0]
        targets = sizes.join(given, F.col("source").eqNullSafe(F.col("w_source")), "left").select("source", F.coalesce("w", F.lit(least), F.lit(1.0)).alias("weight"))
    tree = broadcast_if_small(share_tree(targets).withColumnRenamed("source", "t_source"))
    placed = ranked.join(tree, F.col("source").eqNullSafe(F.col("t_source")))
    return placed.select("doc_id", "source", "block", block_slot(F.col("steps"), F.col("block")).alias("slot"), "place")
