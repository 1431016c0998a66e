"""Values as they stood at a point in time: counters at a post's age, attributes at its publication."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidings.functions.plan import broadcast_if_small
from tidings.functions.timefn import utc_day

AGES = {"likes_1h": 1, "likes_6h": 6, "likes_24h": 24}


def engagement_at_age(headlines: DataFrame, readings: DataFrame, ages: dict[str, int] = AGES) -> DataFrame:
    """``id, account, date`` of every headline and, per age in hours, the likes last read by then.

    Only readings from publication on count, both ends included; of several at one instant the
    greatest. Posts without such a reading have null. One pass: the readings meet their post once
    and a conditional maximum answers every age, with the rows still partitioned by id.
    """
    posts = headlines.select("id", "account", "date")
    longest = F.expr(f"INTERVAL {max(ages.values())} HOURS")
    read = readings.where(F.col("likes").isNotNull()).select(F.col("id").alias("_id"), "read_at", "likes")
    in_time = (F.col("id") == F.col("_id")) & F.col("read_at").between(F.col("date"), F.col("date") + longest)
    joined = posts.join(read, in_time, "left")
    latest = {name: F.max(F.when(F.col("read_at") <= F.col("date") + F.expr(f"INTERVAL {h} HOURS"), F.struct("read_at", "likes"))) for name, h in ages.items()}
    return joined.groupBy("id", "account", "date").agg(*[v["likes"].alias(name) for name, v in latest.items()])


def validity_intervals(history: DataFrame, key: str = "account") -> DataFrame:
    """``history`` with ``valid_to``: when a later row of the key replaces it; null while it is in force.

    Of rows valid from the same instant the greatest ``version`` counts. Copies count once.
    """
    same_start = Window.partitionBy(key, "valid_from").orderBy(F.desc("version"))
    first = history.withColumn("_n", F.row_number().over(same_start)).where("_n = 1").drop("_n")
    return first.withColumn("valid_to", F.lead("valid_from").over(Window.partitionBy(key).orderBy("valid_from")))


def headlines_by_outlet_version(headlines: DataFrame, history: DataFrame) -> DataFrame:
    """Headlines per UTC day and the country, category and importance listed when they were published.

    Headlines of accounts not listed by then are counted under nulls.
    """
    listed = validity_intervals(history).select(F.col("account").alias("_account"), "valid_from", "valid_to", "country", "category", "importance")
    in_force = (F.col("account") == F.col("_account")) & (F.col("date") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("date") < F.col("valid_to")))
    joined = headlines.select("account", "date").join(broadcast_if_small(listed), in_force, "left")
    return joined.groupBy(utc_day(F.col("date")).alias("day"), "country", "category", "importance").agg(F.count(F.lit(1)).alias("n_headlines"))
