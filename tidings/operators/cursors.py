"""Per-account high-water marks and the operators that pick the new posts of a cycle.

A cursor is the newest stored publication time of an account. It is per account, so it is
not a Spark watermark (one value per query): it lives in the stored table and is derived from
it each cycle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidings.functions.plan import broadcast_if_small
from tidings.session import checkpoint_root

SENTINEL = "1900-01-01 00:00:00Z"


def sentinel_date():
    """The cursor of a tracked account with nothing stored: 1900-01-01 00:00 UTC."""
    return F.expr(f"TIMESTAMP '{SENTINEL}'")


def latest_per_account(headlines: DataFrame) -> DataFrame:
    """``(account, date)``: the newest stored publication time of every stored account.

    A partial/final ``max`` aggregate: each task reduces its rows to one per account before the
    shuffle, so a hot account costs one row per task, not its row count.
    """
    return headlines.groupBy("account").agg(F.max("date").alias("date"))


def tracked_accounts(outlets: DataFrame) -> DataFrame:
    """Accounts the poller follows: every outlet whose importance is not exactly 'international'.

    A null importance is kept; accounts compare case-sensitively, untrimmed.
    """
    return outlets.where(~F.col("importance").eqNullSafe("international")).select("account").distinct()


def account_cursors(headlines: DataFrame, outlets: DataFrame, backfill_new: bool = True) -> DataFrame:
    """``(account, date)`` cursors of one cycle.

    Every stored account keeps its high-water mark (also accounts missing from ``outlets``).
    With ``backfill_new`` a tracked account with nothing stored starts at 1900-01-01 UTC; without
    it, those sentinel rows appear only while the whole table is empty, as the original poller
    behaved (so an outlet added later is never polled).
    """
    marks = latest_per_account(headlines)
    tracked = tracked_accounts(outlets)
    if backfill_new:
        fresh = tracked.join(marks.select("account"), "account", "left_anti")
    elif marks.isEmpty():
        fresh = tracked
    else:
        return marks.select("account", "date")
    return marks.select("account", "date").unionByName(fresh.select("account", sentinel_date().alias("date")))


def settled_cursors(cursors: DataFrame) -> DataFrame:
    """``(_c_account, _c_date)``, computed once and broadcast if few enough.

    Cursors are aggregated from the whole stored table, whose size hides from the planner that
    there is only one row per account; left to itself it would shuffle the feed by account.
    """
    checkpoint_root(cursors.sparkSession)
    return broadcast_if_small(cursors.select(F.col("account").alias("_c_account"), F.col("date").alias("_c_date")).checkpoint())


def posts_since_cursor(posts: DataFrame, cursors: DataFrame) -> DataFrame:
    """Posts of accounts with a cursor, published at or after it (instants compare, not text).

    A left-semi join on the account with the residual ``date >= cursor``; the feed stays where it
    is, as the cursors are broadcast. Repeats and refetches stay.
    """
    c = settled_cursors(cursors)
    return posts.join(c, (posts["account"] == c["_c_account"]) & (posts["date"] >= c["_c_date"]), "left_semi")


def posts_before_cursor(posts: DataFrame, cursors: DataFrame) -> DataFrame:
    """Posts of accounts with a cursor, published before it: the ones no later cycle looks at."""
    c = settled_cursors(cursors)
    return posts.join(c, (posts["account"] == c["_c_account"]) & (posts["date"] < c["_c_date"]), "left_semi")


def posts_since_file_cursor(posts: DataFrame, cursors: DataFrame) -> DataFrame:
    """Like ``posts_since_cursor``, but as if the poll files were ingested one after another.

    Files of an account are ordered by ``(landed_at, file_path)``. File k is compared with the
    account's cursor advanced by every earlier file of this input: the greatest ``date`` among
    their posts. That equals ingesting each file in its own cycle because a post newer than the
    cursor cannot be stored yet, so an earlier file moves the cursor exactly to its newest post
    whenever that is newer. Callers pass posts whose ids are not stored yet.
    """
    per_file = posts.groupBy("account", "file_path", "landed_at").agg(F.max("date").alias("_file_max"))
    order = Window.partitionBy("account").orderBy("landed_at", "file_path").rowsBetween(
        Window.unboundedPreceding, -1
    )
    c = cursors.select(F.col("account").alias("_c_account"), F.col("date").alias("_c_date"))
    files = per_file.withColumn("_before", F.max("_file_max").over(order)).join(
        c, per_file["account"] == c["_c_account"], "inner"
    )
    files = files.select(
        "file_path", F.greatest(F.col("_c_date"), F.coalesce("_before", "_c_date")).alias("_cursor")
    )
    kept = posts.join(files, "file_path", "inner").where(F.col("date") >= F.col("_cursor"))
    return kept.drop("_cursor")


def feed_take_while(posts: DataFrame, cursors: DataFrame) -> DataFrame:
    """Per poll file, the leading run of posts before the first one older than the cursor.

    Lines are read in ``line_no`` order; the first post strictly older than its account's cursor
    stops the file, and it and everything after it are dropped, even newer posts. Unreadable
    lines are not in ``posts`` and so never stop a file. A file landing twice is read once.
    """
    c = settled_cursors(cursors)
    lines = posts.dropDuplicates(["file_path", "line_no"])
    with_cursor = lines.join(c, lines["account"] == c["_c_account"], "inner")
    upto = Window.partitionBy("file_path").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    stopped = F.max((F.col("date") < F.col("_c_date")).cast("int")).over(upto)
    return with_cursor.withColumn("_stopped", stopped).where(F.col("_stopped") == 0).drop(
        "_stopped", "_c_account", "_c_date"
    )


def earliest_landing(posts: DataFrame) -> DataFrame:
    """One row per post id: its earliest landing by ``landed_at``, then ``file_path``, ``line_no``.

    A window over the id; the shuffle is by id, which spreads evenly however skewed accounts
    are, and the output stays hash-partitioned by id for joins and aggregates that follow.
    """
    first = Window.partitionBy("id").orderBy("landed_at", "file_path", "line_no")
    return posts.withColumn("_rank", F.row_number().over(first)).where(F.col("_rank") == 1).drop("_rank")


def latest_landing(posts: DataFrame) -> DataFrame:
    """One row per post id: its latest landing, plus ``n_landings`` (all its rows)."""
    last = Window.partitionBy("id").orderBy(F.desc("landed_at"), F.desc("file_path"), F.desc("line_no"))
    everything = Window.partitionBy("id")
    return (
        posts.withColumn("_rank", F.row_number().over(last))
        .withColumn("n_landings", F.count(F.lit(1)).over(everything))
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )


def drop_stored_posts(posts: DataFrame, headlines: DataFrame) -> DataFrame:
    """Posts whose id is not stored, one row per id (the earliest landing).

    The anti-join and the window share one hash partitioning by id, so the feed is shuffled
    once for both.
    """
    fresh = posts.join(headlines.select("id"), "id", "left_anti")
    return earliest_landing(fresh)
