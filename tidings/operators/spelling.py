"""Names that a headline spells with one wrong letter.

One edit (a letter too many, missing or wrong, or two neighbours swapped) leaves the beginning or
the end of a name intact. So names are indexed by their first and their last half, a candidate is
compared only with names of about its length that share one, and only matches leave their row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings import schemas
from tidings.functions.plan import broadcast_if_small, computed_once
from tidings.operators.entities import tokens


def one_edit_apart(a: Column, b: Column) -> Column:
    """True if one inserted, deleted or replaced character, or one swap of neighbours, turns ``a`` into ``b``."""
    distance = F.levenshtein(a, b)
    swapped = F.exists(
        F.sequence(F.lit(1), F.greatest(F.length(a) - 1, F.lit(1))),
        lambda i: F.concat(F.substring(a, F.lit(1), i - 1), F.substring(a, i + 1, F.lit(1)), F.substring(a, i, F.lit(1)), F.substring(a, i + 2, F.length(a))) == b,
    )
    return (distance == 1) | ((distance == 2) & (F.length(a) == F.length(b)) & swapped)


def _halves(text: Column, size: Column) -> Column:
    """The beginning and end of ``text`` that identify names of ``size`` characters, one between them left out."""
    head = F.floor((size - 1) / 2).cast("int")
    return F.array(
        F.struct(size.alias("size"), F.lit("start").alias("side"), F.substring(text, F.lit(1), head).alias("part")),
        F.struct(size.alias("size"), F.lit("end").alias("side"), F.right(text, size - 1 - head).alias("part")),
    )


def misspelt_names(headlines: DataFrame, gazetteer: DataFrame, min_length: int = 5) -> DataFrame:
    """``id, written, surface, n_times``: runs of words in a headline that are one edit away from a dictionary name.

    Names have at least ``min_length`` characters and one of the seven stored labels. What equals any
    dictionary entry, ignoring case, misspells nothing. Null headlines have no words.
    """
    known = gazetteer.select(F.trim("surface").alias("surface"), "label").where("surface is not null")
    names = known.where(F.col("label").isin([label for _, label in schemas.ENTITY_COLUMNS]) & (F.length("surface") >= min_length)).select("surface").distinct()
    index = names.select("surface", F.explode(_halves(F.col("surface"), F.length("surface"))).alias("key"))
    # A missing or added blank changes the number of words by one.
    limits = names.agg(F.max(F.size(F.split("surface", " ")) + 1), F.min(F.length("surface")) - 1, F.max(F.length("surface")) + 1).collect()[0]
    longest, shortest_text, longest_text = limits if limits[0] else (1, 0, 0)

    words = headlines.select("id", computed_once(F.filter(tokens(F.col("headline")), lambda t: t != "")).alias("w")).where(F.size("w") > 0)
    starts = words.select("id", "w", F.explode(F.sequence(F.lit(1), F.size("w"))).alias("at"))
    runs = starts.select("id", "at", F.explode(F.transform(F.sequence(F.lit(1), F.least(F.lit(longest), F.size("w") - F.col("at") + 1)), lambda n: F.array_join(F.slice("w", F.col("at"), n), " "))).alias("written"))
    runs = runs.where(F.length("written").between(shortest_text, longest_text))
    sizes = F.array(*[F.length("written") + d for d in (-1, 0, 1)])
    keyed = runs.select("id", "at", "written", F.explode(F.flatten(F.transform(sizes, lambda n: _halves(F.col("written"), n)))).alias("key"))
    near = keyed.join(broadcast_if_small(index), "key").where(one_edit_apart(F.col("written"), F.col("surface")))
    entries = broadcast_if_small(known.select(F.lower("surface").alias("entry")).distinct())
    wrong = near.join(entries, F.lower("written") == F.col("entry"), "left_anti")
    return wrong.groupBy("id", "written", "surface").agg(F.count_distinct("at").alias("n_times"))
