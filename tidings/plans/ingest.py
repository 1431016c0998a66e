"""The ingest cycle: landed lines -> new, cleaned, validated rows appended to the fact table.

One cycle replaces the original per-account polling loop by a single distributed job:

    classify lines (rejects aside) -> cursors -> posts at or after their cursor
    -> drop stored ids, one row per id -> clean and annotate -> stage
    -> check constraints -> publish atomically (or write nothing) -> counts

The only state is the stored table itself: cursors are recomputed from it, so a repeated
cycle over the same landed lines finds nothing new and appends nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings import schemas
from tidings.operators.cleaning import clean_posts
from tidings.operators.cursors import (
    account_cursors,
    drop_stored_posts,
    earliest_landing,
    posts_before_cursor,
    posts_since_cursor,
    posts_since_file_cursor,
)
from tidings.operators.quality import check_constraints, int_overflow
from tidings.operators.writes import BatchRejected, FactTable, batch_size_and_fingerprint
from tidings.session import stored as stored_once
from tidings.sources.posts import classify_lines, rejects


def _stored_ids_in_range(stored: DataFrame, candidates: DataFrame) -> DataFrame:
    """Stored ids between the smallest and largest candidate id.

    Exact for the anti-join (a stored id equal to a candidate lies in that range) and cheap to
    read when the table is written in id order, as time-ordered post ids arrive: Parquet
    statistics then skip every row group outside the range.
    """
    lo, hi = candidates.agg(F.min("id"), F.max("id")).collect()[0]
    if lo is None:
        return stored.select("id").limit(0)
    return stored.select("id").where(F.col("id").between(lo, hi))


def new_posts(
    posts: DataFrame,
    stored: DataFrame,
    outlets: DataFrame,
    sequential_files: bool = False,
    backfill_new: bool = True,
) -> DataFrame:
    """One row per post id that a cycle appends, at its earliest landing.

    ``sequential_files`` treats the poll files of the input as separate cycles in landing
    order, so a later file is compared with the cursor an earlier file has already moved; a
    stream uses it to get the same rows however its files are grouped into micro-batches.
    """
    cursors = account_cursors(stored, outlets, backfill_new)
    # Cursors only move forward, so a post older than the stored one is out in either mode.
    since = posts_since_cursor(posts, cursors)
    if sequential_files:
        known = _stored_ids_in_range(stored, since)
        return earliest_landing(posts_since_file_cursor(since.join(known, "id", "left_anti"), cursors))
    # Their ids, texts and entities are read in turn, which would each parse the landed lines again.
    landed = stored_once(earliest_landing(since), "landed-posts")
    return landed.join(_stored_ids_in_range(stored, landed), "id", "left_anti")


def missed_posts(posts: DataFrame, stored: DataFrame, outlets: DataFrame) -> DataFrame:
    """One row per landed post that is older than its account's cursor and was never stored."""
    older = posts_before_cursor(posts, account_cursors(stored, outlets))
    return drop_stored_posts(older, _stored_ids_in_range(stored, older))


def backfill(table: FactTable, posts: DataFrame, outlets: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Append the posts that ingest cycles have passed over, and return the appended rows.

    Older posts never move a cursor, so this doesn't affect later cycles; a second run over the
    same posts finds them stored and appends nothing.
    """
    fresh = missed_posts(posts, table.read(), outlets).persist()
    _, published, path = append_batch(table, clean_posts(fresh, gazetteer, unique_ids=True))
    fresh.unpersist()
    return table.read_staged(path) if published else table.spark.createDataFrame([], table.schema)


def ingest_batch(
    posts: DataFrame,
    stored: DataFrame,
    outlets: DataFrame,
    gazetteer: DataFrame,
    sequential_files: bool = False,
    backfill_new: bool = True,
) -> DataFrame:
    """The 18-column rows a cycle appends (not yet written)."""
    fresh = new_posts(posts, stored, outlets, sequential_files, backfill_new)
    return clean_posts(fresh, gazetteer, unique_ids=True)


def ingest_counts(appended: DataFrame, cursors: DataFrame) -> DataFrame:
    """New rows per account with a cursor (0 included), plus a total row with a null account."""
    new = appended.groupBy("account").agg(F.count("id").alias("n"))
    per = cursors.select("account").join(new, "account", "left")
    return per.rollup("account").agg(F.sum(F.coalesce("n", F.lit(0))).alias("n_new"))


@dataclass
class CycleResult:
    batch_id: str | None
    published: bool
    appended: DataFrame
    counts: DataFrame
    rejects_path: str | None


def append_batch(table: FactTable, batch: DataFrame, batch_id: str | None = None) -> tuple[str | None, bool, str | None]:
    """Validate a batch against the table and publish it whole, or raise and write nothing.

    Returns ``(batch_id, published, path)``. An empty batch publishes nothing. A batch whose id
    is already published is skipped, so replaying a batch adds nothing. The batch id defaults
    to a fingerprint of the batch's rows, which makes a repeated batch recognisable.
    """
    wide = [c for c in schemas.COUNTER_COLUMNS if dict(batch.dtypes)[c] not in ("int", "smallint", "tinyint")]
    if wide:  # storing casts counters to 32 bits, so wider ones are checked before
        too_large = int_overflow(batch, wide).limit(5).collect()
        if too_large:
            raise BatchRejected(f"batch breaks table constraints, nothing written; first violations: {[tuple(r) for r in too_large]}")
    staging = table.stage(batch)
    staged = table.read_staged(staging)
    n, fingerprint = batch_size_and_fingerprint(staged, staged.columns)
    if n == 0:
        table.discard(staging)
        return batch_id, False, None
    bid = batch_id or fingerprint
    if table.has_batch(bid):
        table.discard(staging)
        return bid, False, table.batch_path(bid)
    violations = check_constraints(staged, table.read())
    if not violations.isEmpty():
        sample = [tuple(r) for r in violations.limit(5).collect()]
        table.discard(staging)
        raise BatchRejected(f"batch breaks table constraints, nothing written; first violations: {sample}")
    published = table.commit(staging, bid)
    return bid, published, table.batch_path(bid)


def run_cycle(
    table: FactTable,
    feed: DataFrame,
    outlets: DataFrame,
    gazetteer: DataFrame,
    rejects_dir: str | None = None,
    batch_id: str | None = None,
    sequential_files: bool = False,
    backfill_new: bool = True,
) -> CycleResult:
    """One ingest cycle over landed feed rows into ``table``.

    Unreadable lines are written to ``rejects_dir/batch=<id>`` with their reason. The parsed
    lines are persisted for the cycle, so the JSON is parsed once for rejects and posts.
    """
    classified = classify_lines(feed).persist()
    try:
        posts = classified.where(F.col("reason").isNull()).drop("reason")
        stored = table.read()
        cursors = account_cursors(stored, outlets, backfill_new)
        # The new posts feed both the text cleaning and the entity search; keep them for the cycle.
        fresh = new_posts(posts, stored, outlets, sequential_files, backfill_new).persist()
        batch = clean_posts(fresh, gazetteer, unique_ids=True)
        # Rejects go first: once the batch is published, a replay stops before it gets here.
        rej_path = None
        if rejects_dir is not None:
            bad = rejects(classified)
            n_bad, fingerprint = batch_size_and_fingerprint(bad, ["file_path", "line_no"])
            if n_bad:
                rej_path = f"{rejects_dir.rstrip('/')}/batch={batch_id or fingerprint}"
                bad.write.mode("overwrite").parquet(rej_path)
        bid, published, path = append_batch(table, batch, batch_id)
        fresh.unpersist()
        appended = table.read_staged(path) if published else table.spark.createDataFrame([], table.schema)
        counts = ingest_counts(appended, cursors)
        return CycleResult(bid, published, appended, counts, rej_path)
    finally:
        classified.unpersist()
