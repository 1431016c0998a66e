"""How many different people, places and organisations are in the news, from stored daily summaries.

A summary is a mergeable sketch of the distinct lemmas of one country and day, a few kilobytes
however many headlines it stands for. Any range of days is answered by merging summaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings import schemas
from tidings.functions.timefn import utc_day

#: Registers of a sketch as a power of two: a standard error of 1.04 / sqrt(2 ** 13), 1.1%.
PRECISION = 13


def daily_summaries(mentions: DataFrame) -> DataFrame:
    """``country, day, lemmas`` from headlines with a country; days whose headlines name nothing have an empty sketch."""
    named = F.array_distinct(F.array_compact(F.flatten(F.array_compact(F.array(*schemas.ENTITY_NAMES)))))
    rows = mentions.select("country", utc_day(F.col("date")).alias("day"), F.explode_outer(named).alias("lemma"))
    return rows.groupBy("country", "day").agg(F.hll_sketch_agg("lemma", F.lit(PRECISION)).alias("lemmas"))


def add_summaries(mentions: DataFrame, path: str) -> None:
    """Write the summaries of new days below ``path``; those of earlier days stay as they are."""
    daily_summaries(mentions).repartition("day").write.mode("append").partitionBy("day").parquet(path)


def distinct_in_range(summaries: DataFrame, days: int = 28) -> DataFrame:
    """``country, day, n_distinct``: lemmas of the ``days`` days up to each day, from a country's first to its last day."""
    span = summaries.groupBy("country").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    every = span.select("country", "last", F.explode(F.sequence("first", "last")).alias("day")).drop("last")
    until = span.select(F.col("country").alias("_country"), "last")
    reach = summaries.join(F.broadcast(until), F.col("country").eqNullSafe(F.col("_country")))
    reach = reach.select("country", F.explode(F.sequence("day", F.least("last", F.date_add("day", days - 1)))).alias("day"), "lemmas")
    counted = reach.groupBy("country", "day").agg(F.hll_sketch_estimate(F.hll_union_agg("lemmas")).alias("n"))
    return every.join(counted, ["country", "day"], "left").select("country", "day", F.coalesce("n", F.lit(0)).cast("long").alias("n_distinct"))
