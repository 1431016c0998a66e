"""The ingest cycle, all-or-nothing appends and the ingest stream, on invented feeds."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from fixtures import feed_df, outlets_df, post_json, stored_df, ts
from tidings import schemas
from tidings.operators.writes import BatchRejected, FactTable
from tidings.plans import ingest
from tidings.sources.posts import read_posts


def _seeded(spark, workdir):
    seed = f"{workdir}/seed"
    stored_df(spark).write.parquet(seed)
    return FactTable(spark, f"{workdir}/table", seeds=[seed])


def _gaz(spark):
    return spark.createDataFrame([("nieuws", "EVENT", "nieuws")], schemas.GAZETTEER)


def ids(df):
    return sorted(r["id"] for r in df.select("id").collect())


def test_cycle_appends_new_posts_once(spark, workdir):
    table = _seeded(spark, workdir)
    first = ingest.run_cycle(table, feed_df(spark), outlets_df(spark), _gaz(spark), rejects_dir=f"{workdir}/rejects")
    assert first.published and ids(first.appended) == [12, 13, 21, 30]
    row = first.appended.where("id = 13").collect()[0]
    assert row["events"] == ["nieuws"] and row["media"] == "null" and row["headline"] == "nieuws"
    counts = {r["account"]: r["n_new"] for r in first.counts.collect()}
    assert counts == {"ochtend": 2, "polder": 1, "stad": 1, "ghost": 0, None: 4}
    again = ingest.run_cycle(table, feed_df(spark), outlets_df(spark), _gaz(spark))
    assert not again.published and again.appended.count() == 0
    assert ids(table.read()) == [10, 11, 12, 13, 20, 21, 30, 90]


def test_rejected_batch_writes_nothing(spark, workdir):
    table = _seeded(spark, workdir)
    bad = stored_df(spark).where("id = 10").withColumn("id", F.lit(77).cast("bigint")).withColumn("url", F.lit(None).cast("string"))
    with pytest.raises(BatchRejected):
        ingest.append_batch(table, bad)
    stored_again = stored_df(spark).where("id = 11")
    with pytest.raises(BatchRejected):
        ingest.append_batch(table, stored_again)
    assert ids(table.read()) == [10, 11, 20, 90]


def test_replayed_batch_is_skipped(spark, workdir):
    table = _seeded(spark, workdir)
    batch = stored_df(spark).where("id = 10").withColumn("id", F.lit(70).cast("bigint"))
    bid, published, _ = ingest.append_batch(table, batch)
    assert published
    bid2, published2, _ = ingest.append_batch(table, batch)
    assert bid2 == bid and not published2
    assert ids(table.read()) == [10, 11, 20, 70, 90]


# Invented poll files of two tracked accounts: (file, landed_at, account, [(id, date), ...]).
POLLS = [
    ("a1", "2021-03-01 11:00:00", "ochtend", [(105, "2021-03-01 10:50:00"), (104, "2021-03-01 10:20:00")]),
    ("p1", "2021-03-01 11:00:00", "polder", [(201, "2021-03-01 09:00:00")]),
    ("a2", "2021-03-01 12:00:00", "ochtend", [(107, "2021-03-01 11:50:00"), (106, "2021-03-01 10:40:00"), (105, "2021-03-01 10:50:00")]),
    ("a3", "2021-03-01 13:00:00", "ochtend", [(108, "2021-03-01 12:30:00"), (103, "2021-03-01 10:45:00")]),
    ("p2", "2021-03-01 13:00:00", "polder", [(203, "2021-03-01 12:00:00"), (202, "2021-03-01 08:00:00")]),
]


def _poll_rows(poll):
    name, landed, account, posts = poll
    path = f"landing/posts/account={account}/poll={name}/{name}.jsonl"
    return [(path, i, account, ts(landed), post_json(pid, account, d)) for i, (pid, d) in enumerate(posts)]


def _one_cycle_per_file(spark, workdir):
    table = FactTable(spark, f"{workdir}/sequential", seeds=[f"{workdir}/seed"])
    for poll in POLLS:
        feed = spark.createDataFrame(_poll_rows(poll), schemas.FEED_LINES)
        ingest.run_cycle(table, feed, outlets_df(spark), _gaz(spark))
    return table


def test_cursors_follow_appended_batches(spark, workdir):
    from tidings.operators.cursors import account_cursors

    table = _seeded(spark, workdir)
    row = stored_df(spark).where("id = 10").withColumns({"id": F.lit(500).cast("bigint"), "date": F.lit(ts("2021-03-05 10:00:00"))})
    ingest.append_batch(table, row)
    got = {r["account"]: r["date"] for r in account_cursors(table.read(), outlets_df(spark)).collect()}
    assert got["ochtend"] == ts("2021-03-05 10:00:00").replace(tzinfo=None)


def test_backfill_appends_passed_over_posts_once(spark, workdir):
    """Posts older than their account's cursor that no cycle will take."""
    from fixtures import feed_df, outlets_df, stored_df
    from tidings import schemas
    from tidings.operators.writes import FactTable
    from tidings.plans.ingest import backfill
    from tidings.sources.posts import read_posts

    stored_df(spark).write.parquet(f"{workdir}/seed")
    table = FactTable(spark, f"{workdir}/table", seeds=[f"{workdir}/seed"])
    run = lambda: sorted(r["id"] for r in backfill(table, read_posts(feed_df(spark)), outlets_df(spark), spark.createDataFrame([], schemas.GAZETTEER)).collect())
    assert run() == [9, 19]
    assert run() == [] and table.read().count() == 6


def test_new_posts_are_parsed_once_however_often_they_are_read(spark):
    fresh = ingest.new_posts(read_posts(feed_df(spark)), stored_df(spark), outlets_df(spark))
    known = {r["id"] for r in stored_df(spark).collect()}
    ids = [r["id"] for r in fresh.collect()]
    assert ids and len(ids) == len(set(ids)) and not known & set(ids)
    assert "parse_json" not in fresh._jdf.queryExecution().optimizedPlan().toString().lower()
