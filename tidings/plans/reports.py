"""Reports over the stored headlines, most of them joined to the outlet dimension.

The dimension is small and does not grow with the posts, so it is broadcast after a row-count
check (``dimension``); above the limit the join falls back to a shuffle. Day filters are built
as constant instant ranges, so they reach the Parquet scan as pushed filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidings.functions.plan import broadcast_if_small
from tidings.functions.timefn import iso_week_monday, on_day, utc_day
from tidings.operators.quality import distinct_outlets


def dimension(outlets: DataFrame) -> DataFrame:
    """The outlet dimension, exact repeats once, broadcast when its checked size allows."""
    return broadcast_if_small(distinct_outlets(outlets))


def headlines_on_day(headlines: DataFrame, day: str, tz: str = "UTC") -> DataFrame:
    """``(id, account, headline)`` of headlines published on ``day`` in ``tz``, empty ones too."""
    return headlines.where(on_day(F.col("date"), day, tz)).select("id", "account", "headline")


def join_outlets(headlines: DataFrame, outlets: DataFrame) -> DataFrame:
    """Headlines with their outlet's attributes; accounts without an outlet drop out.

    The match is exact and case-sensitive; an account with several distinct outlet rows yields
    one row per outlet row.
    """
    return headlines.join(dimension(outlets), "account", "inner")


def daily_country_counts(headlines: DataFrame, outlets: DataFrame, day: str, tz: str = "UTC") -> DataFrame:
    """Headlines published on ``day`` in ``tz`` per outlet country (the flagship report)."""
    today = headlines_on_day(headlines, day, tz)
    return join_outlets(today, outlets).groupBy("country").agg(F.count("headline").alias("n_headlines"))


def latest_day(headlines: DataFrame) -> str:
    """The most recent UTC publication day in the table: the report's default 'today'."""
    row = headlines.agg(F.max(utc_day(F.col("date"))).alias("d")).collect()[0]
    return str(row["d"]) if row["d"] is not None else "1970-01-01"


def daily_counts_by_outlet(headlines: DataFrame, outlets: DataFrame) -> DataFrame:
    j = join_outlets(headlines.select("account", "date"), outlets)
    return j.groupBy(utc_day(F.col("date")).alias("day"), "account", "outlet", "country").agg(
        F.count(F.lit(1)).alias("n_headlines")
    )


def country_category_cube(headlines: DataFrame, outlets: DataFrame) -> DataFrame:
    """Per UTC day, counts over every combination of country, category and importance.

    ``grouping_level`` has bit 2 for country, bit 1 for category, bit 0 for importance; a set
    bit means that column is aggregated away, which tells a stored null from 'all'. Headlines
    are counted per day and finest combination first, so only those counts are multiplied.
    """
    dims = ["country", "category", "importance"]
    j = join_outlets(headlines.select("account", "date"), outlets).groupBy(utc_day(F.col("date")).alias("day"), *dims).agg(F.count(F.lit(1)).alias("n"))
    sets = [["day", *[d for bit, d in enumerate(dims) if not (mask >> (2 - bit)) & 1]] for mask in range(8)]
    return j.groupingSets(sets, "day", *dims).agg(
        F.grouping_id().cast("int").alias("grouping_level"), F.sum("n").alias("n_headlines")
    ).select("day", *dims, "grouping_level", "n_headlines")


def rolling_country_counts(headlines: DataFrame, outlets: DataFrame) -> DataFrame:
    """Trailing seven-day totals per country for every day between its first and last day."""
    daily = (
        join_outlets(headlines.select("account", "date"), outlets)
        .groupBy("country", utc_day(F.col("date")).alias("day"))
        .agg(F.count(F.lit(1)).alias("n_day"))
    )
    span = daily.groupBy("country").agg(F.min("day").alias("_first"), F.max("day").alias("_last"))
    days = span.select("country", F.explode(F.sequence("_first", "_last")).alias("day"))
    full = days.join(daily, ["country", "day"], "left").na.fill(0, ["n_day"])
    week = Window.partitionBy("country").orderBy("day").rowsBetween(-6, 0)
    return full.select("country", "day", "n_day", F.sum("n_day").over(week).alias("n_7d"))


def hourly_posting_profile(headlines: DataFrame, tz: str = "Europe/Amsterdam") -> DataFrame:
    """Headlines per account by local weekday (1 Monday .. 7 Sunday) and hour in ``tz``."""
    local = F.from_utc_timestamp(F.col("date"), tz)
    weekday = ((F.dayofweek(local) + 5) % 7) + 1
    return headlines.groupBy("account", weekday.alias("weekday"), F.hour(local).alias("hour")).agg(
        F.count(F.lit(1)).alias("n_headlines")
    )


def share_of_voice(headlines: DataFrame, outlets: DataFrame) -> DataFrame:
    counts = (
        join_outlets(headlines.select("account", "date"), outlets)
        .groupBy(utc_day(F.col("date")).alias("day"), "country", "account")
        .agg(F.count(F.lit(1)).alias("n_headlines"))
    )
    country_day = Window.partitionBy("day", "country")
    return counts.withColumn("share", F.col("n_headlines") / F.sum("n_headlines").over(country_day))


def outlet_weekly_rank(headlines: DataFrame, outlets: DataFrame) -> DataFrame:
    counts = (
        join_outlets(headlines.select("account", "date"), outlets)
        .groupBy(iso_week_monday(F.col("date")).alias("week"), "country", "account")
        .agg(F.count(F.lit(1)).alias("n_headlines"))
    )
    order = Window.partitionBy("week", "country").orderBy(F.desc("n_headlines"))
    return counts.withColumn("rank", F.dense_rank().over(order))


def headline_length_stats(headlines: DataFrame) -> DataFrame:
    size = F.length("headline")
    return headlines.groupBy("account").agg(
        F.count(F.lit(1)).alias("n_headlines"),
        F.sum((F.col("headline") == "").cast("long")).alias("n_empty"),
        F.avg(size).alias("avg_chars"),
        F.max(size).alias("max_chars"),
    )


def headline_search(headlines: DataFrame, outlets: DataFrame, term: str) -> DataFrame:
    """Headlines containing ``term``, ignoring case; accounts without an outlet keep a null country."""
    if not term:
        raise ValueError("term must be non-empty")
    hits = headlines.where(F.lower("headline").contains(F.lower(F.lit(term)))).select("id", "account", "date", "headline")
    return hits.join(dimension(outlets).select("account", "country"), "account", "left").select(
        "id", "account", "date", "headline", "country"
    )


def media_type_counts(headlines: DataFrame) -> DataFrame:
    items = F.from_json(F.col("media"), "array<struct<type:string>>")
    per_row = headlines.select(
        utc_day(F.col("date")).alias("day"), "account", F.coalesce(items, F.array().cast("array<struct<type:string>>")).alias("_m")
    )
    return per_row.groupBy("day", "account").agg(
        F.count(F.lit(1)).alias("n_headlines"),
        F.sum((F.size("_m") > 0).cast("long")).alias("n_with_media"),
        F.sum(F.size(F.filter("_m", lambda m: m["type"] == "photo"))).cast("long").alias("n_photos"),
        F.sum(F.size(F.filter("_m", lambda m: m["type"] == "video"))).cast("long").alias("n_videos"),
    )


def engagement_by_outlet(headlines: DataFrame, outlets: DataFrame) -> DataFrame:
    j = join_outlets(headlines.select("account", "date", "likes", "retweets", "replies", "quotes"), outlets)
    return j.groupBy(utc_day(F.col("date")).alias("day"), "account").agg(
        F.count(F.lit(1)).alias("n_headlines"),
        F.sum("likes").cast("long").alias("sum_likes"),
        F.sum("retweets").cast("long").alias("sum_retweets"),
        F.sum("replies").cast("long").alias("sum_replies"),
        F.sum("quotes").cast("long").alias("sum_quotes"),
        F.avg("likes").alias("avg_likes"),
    )


def top_posts_daily(headlines: DataFrame, outlets: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` most liked headlines per country and UTC day (nulls last, then smallest id).

    The rank filter is planned as a per-task group limit before the shuffle, so a busy day
    ships at most ``k`` rows per task.
    """
    j = join_outlets(headlines.select("id", "account", "date", "likes", "headline"), outlets).withColumn(
        "day", utc_day(F.col("date"))
    )
    order = Window.partitionBy("day", "country").orderBy(F.desc_nulls_last("likes"), F.asc("id"))
    ranked = j.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("day", "country", "rank", "id", "account", "likes", "headline")


def posting_sessions(headlines: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Bursts per account: a new session starts after a gap of more than ``gap_minutes``.

    Two stages keep a busy account from landing in one task. Stage 1 sessionizes within
    (account, UTC day) partitions in parallel. Stage 2 sorts only those day-level sessions per
    account and merges neighbours whose gap is within the limit, so its input is about as large
    as the output, not the posts.
    """
    gap = F.expr(f"INTERVAL {gap_minutes} MINUTES")
    rows = headlines.select("account", "date").withColumn("_day", utc_day(F.col("date")))
    w1 = Window.partitionBy("account", "_day").orderBy("date")
    starts = (F.lag("date").over(w1).isNull()) | (F.col("date") > F.lag("date").over(w1) + gap)
    local = (
        rows.withColumn("_new", starts.cast("int"))
        .withColumn("_sid", F.sum("_new").over(w1.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("account", "_day", "_sid")
        .agg(F.min("date").alias("s"), F.max("date").alias("e"), F.count(F.lit(1)).alias("n"))
    )
    w2 = Window.partitionBy("account").orderBy("s", "e")
    merged = (
        local.withColumn("_prev_end", F.lag("e").over(w2))
        .withColumn("_new", (F.col("_prev_end").isNull() | (F.col("s") > F.col("_prev_end") + gap)).cast("int"))
        .withColumn("_gid", F.sum("_new").over(w2.rowsBetween(Window.unboundedPreceding, 0)))
    )
    return merged.groupBy("account", "_gid").agg(
        F.min("s").alias("session_start"), F.max("e").alias("session_end"), F.sum("n").cast("long").alias("n_headlines")
    ).drop("_gid")


def engagement_percentiles(headlines: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of likes per account (nulls ignored).

    ``percentile_approx`` keeps a mergeable quantile summary per account; its rank error is at
    most n / ``accuracy``.
    """
    q = F.percentile_approx("likes", [0.5, 0.9, 0.99], accuracy)
    return (
        headlines.where(F.col("likes").isNotNull())
        .groupBy("account")
        .agg(F.count("likes").alias("n"), q.alias("_q"))
        .select("account", "n", *[F.col("_q")[i].cast("int").alias(name) for i, name in enumerate(["p50", "p90", "p99"])])
    )


def sample_headlines_by_country(headlines: DataFrame, outlets: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Each headline kept independently with probability ``fraction``: a stratified sample.

    The coin is a hash of (seed, id), so the same seed gives the same sample however the input
    is partitioned or retried. An account with several outlet rows keeps its smallest country.
    """
    coin = (F.xxhash64(F.lit(seed), F.col("id")) % F.lit(1 << 30)).cast("double")
    coin = F.abs(coin) / F.lit(float(1 << 30))
    picked = headlines.select("id", "account", "headline").where(coin < F.lit(fraction))
    rows = join_outlets(picked, outlets).groupBy("id").agg(F.min(F.struct("country", "account", "headline")).alias("_r"))
    return rows.select("id", F.col("_r.account").alias("account"), F.col("_r.country").alias("country"), F.col("_r.headline").alias("headline"))


def sort_by_account_recency(headlines: DataFrame) -> DataFrame:
    """Stored rows ordered by account, then newest first (ties by id, newest first).

    A global sort: Spark samples the keys and range-partitions on them, so one busy account is
    spread over several tasks by date instead of landing in one.
    """
    return headlines.select("account", "date", "id").orderBy("account", F.desc("date"), F.desc("id"))
