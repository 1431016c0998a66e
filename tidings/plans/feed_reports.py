"""Reports over the landing zone: posts as landed, before and beside the stored table.

Most of them look at one record per post id at its earliest landing,
which shuffles the posts once by id; the aggregates after it run with partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings import schemas
from tidings.functions.plan import computed_once, shuffled
from tidings.functions.text import hashtags, is_repost, mentions
from tidings.functions.timefn import utc_day
from tidings.operators.cursors import drop_stored_posts, earliest_landing, latest_landing, tracked_accounts
from tidings.operators.graph import core_numbers, pagerank


def hashtag_counts(posts: DataFrame) -> DataFrame:
    first = earliest_landing(posts.select("id", "account", "date", "text", "landed_at", "file_path", "line_no"))
    tags = first.select(utc_day(F.col("date")).alias("day"), "account", F.explode(hashtags(F.col("text"))).alias("tag"))
    return tags.groupBy("day", "account", "tag").agg(F.count(F.lit(1)).alias("n_uses"))


def mention_graph(posts: DataFrame) -> DataFrame:
    """``(source, target, n_mentions, n_posts)``: account-to-handle mention edges, lower-cased.

    Repeats are counted inside the post's row, so one aggregate gives both numbers.
    """
    first = earliest_landing(posts.select("id", "account", "text", "landed_at", "file_path", "line_no"))
    named = first.select(F.lower("account").alias("source"), computed_once(mentions(F.col("text"))).alias("all"))
    times = F.transform(F.array_distinct("all"), lambda x: F.struct(x.alias("target"), F.size(F.filter("all", lambda y: y == x)).alias("n")))
    m = named.select("source", F.explode(times).alias("m")).select("source", "m.target", "m.n").where(F.col("source") != F.col("target"))
    return m.groupBy("source", "target").agg(F.sum("n").alias("n_mentions"), F.count(F.lit(1)).alias("n_posts"))


def mention_pagerank(posts: DataFrame) -> DataFrame:
    edges = mention_graph(posts)
    ranks = pagerank(edges, "source", "target", "n_mentions")
    return ranks.select(F.col("node").alias("handle"), "rank")


def mention_core(posts: DataFrame) -> DataFrame:
    """``(handle, n_neighbours, core, in_core)``: how deep each handle lies in the mention graph."""
    cores = core_numbers(mention_graph(posts), "source", "target")
    deepest = cores.agg(F.max("core")).first()[0]
    return cores.select(F.col("node").alias("handle"), "n_neighbours", F.col("core").cast("int").alias("core"), (F.col("core") == F.lit(deepest)).alias("in_core"))


def repost_share(posts: DataFrame) -> DataFrame:
    first = earliest_landing(posts.select("id", "account", "text", "landed_at", "file_path", "line_no"))
    return (
        first.groupBy("account")
        .agg(F.count(F.lit(1)).alias("n_posts"), F.sum(is_repost(F.col("text")).cast("long")).alias("n_reposts"))
        .withColumn("share", F.col("n_reposts") / F.col("n_posts"))
    )


def latest_engagement(posts: DataFrame) -> DataFrame:
    last = latest_landing(posts)
    return last.select(
        "id", "account", *schemas.POST_COUNTERS, F.col("landed_at").alias("last_seen"), "n_landings"
    )


def engagement_growth(posts: DataFrame, headlines: DataFrame) -> DataFrame:
    latest = latest_engagement(posts)
    j = headlines.select("id", "account", "likes", "retweets").join(
        shuffled(latest.select("id", "like_count", "retweet_count")), "id", "inner"
    )
    return j.select(
        "id",
        "account",
        F.col("likes").alias("likes_stored"),
        F.col("like_count").alias("likes_latest"),
        (F.col("like_count").cast("long") - F.col("likes").cast("long")).alias("likes_gain"),
        (F.col("retweet_count").cast("long") - F.col("retweets").cast("long")).alias("retweets_gain"),
    )


def conversation_sizes(posts: DataFrame) -> DataFrame:
    first = earliest_landing(
        posts.where(F.col("conversation_id").isNotNull()).select(
            "id", "account", "date", "conversation_id", "landed_at", "file_path", "line_no"
        )
    )
    out = first.groupBy("conversation_id").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.count_distinct("account").alias("n_accounts"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.max(F.col("id") == F.col("conversation_id")).alias("root_present"),
    )
    return out.where(F.col("n_posts") >= 2)


def late_arrivals(posts: DataFrame, threshold_s: int = 86_400) -> DataFrame:
    first = earliest_landing(posts.select("id", "account", "date", "landed_at", "file_path", "line_no"))
    delay = F.unix_micros("landed_at") - F.unix_micros("date")
    delay_s = F.floor(F.max("_d") / F.lit(1_000_000)).cast("long")
    return first.select(utc_day(F.col("date")).alias("day"), "account", delay.alias("_d")).groupBy("day", "account").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.sum((F.col("_d") > threshold_s * 1_000_000).cast("long")).alias("n_late"),
        delay_s.alias("max_delay_s"),
    )


def feed_staleness(feed: DataFrame, posts: DataFrame, outlets: DataFrame, quiet_hours: float = 24.0) -> DataFrame:
    """Tracked accounts and the time since their newest landed post, against the newest landing."""
    now_us = feed.agg(F.max(F.unix_micros("landed_at"))).collect()[0][0]
    landed = feed.groupBy("account").agg(F.max("landed_at").alias("last_landed"))
    posted = posts.groupBy("account").agg(F.max("date").alias("last_post"))
    t = tracked_accounts(outlets).join(landed, "account", "left").join(posted, "account", "left")
    silent = (F.lit(now_us) - F.unix_micros("last_post")) / F.lit(3_600_000_000.0)
    return t.select(
        "account",
        "last_landed",
        "last_post",
        silent.alias("hours_silent"),
        (F.col("last_post").isNull() | (silent > quiet_hours)).alias("stale"),
    )


def poll_yield(classified: DataFrame, headlines: DataFrame) -> DataFrame:
    """Per landed file: lines, readable posts, rejects, and ids seen there for the first time."""
    per_file = classified.groupBy("file_path").agg(
        F.first("account").alias("account"),
        F.min("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(F.col("reason").isNull().cast("long")).alias("n_posts"),
        F.sum(F.col("reason").isNotNull().cast("long")).alias("n_rejects"),
    )
    posts = classified.where(F.col("reason").isNull()).select("id", "file_path", "landed_at")
    unseen = posts.join(headlines.select("id"), "id", "left_anti")
    first_file = unseen.groupBy("id").agg(F.min(F.struct("landed_at", "file_path")).alias("_f"))
    fresh = first_file.groupBy(F.col("_f.file_path").alias("file_path")).agg(F.count(F.lit(1)).alias("n_fresh"))
    return per_file.join(shuffled(fresh), "file_path", "left").na.fill(0, ["n_fresh"]).select(
        "file_path", "account", "landed_at", "n_lines", "n_posts", "n_rejects", "n_fresh"
    )


def link_domains(posts: DataFrame, headlines: DataFrame) -> DataFrame:
    """Out-link hosts per account over one record per id, the stored version first."""
    landed = drop_stored_posts(posts.select("id", "account", "links", "landed_at", "file_path", "line_no"), headlines)
    records = headlines.select("account", "links").unionByName(landed.select("account", "links"))
    links = records.select("account", F.explode("links").alias("link")).where(F.col("link").contains("://"))
    host = F.lower(F.regexp_extract("link", r"://([^/]*)", 1))
    return links.groupBy("account", host.alias("host")).agg(F.count(F.lit(1)).alias("n_links"))


def rejects_by_step(rejected: DataFrame, steps: DataFrame) -> DataFrame:
    """``(step, reason, n_lines)`` of the lines an ingest stream rejected.

    ``steps`` tells in which landing step each ``file_path`` arrived.
    """
    return rejected.join(steps.select("file_path", "step").distinct(), "file_path").groupBy("step", "reason").agg(F.count(F.lit(1)).alias("n_lines"))
