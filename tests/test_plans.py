"""Physical plans: filters and columns reach the scan, the dimension is broadcast, and no
Python runs in the reading, cleaning and annotating paths."""

import pytest

from tidings import jobs, schemas
from tidings.llm import ngram_join

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "PythonUDF", "FlatMapGroupsInPandas")


def _plan(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "100000")
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_pushes_the_day_and_broadcasts_outlets(spark, sf001):
    plan = _plan(jobs.daily_country_counts(spark, sf001, day="2024-03-01"))
    assert "GreaterThanOrEqual(date,2024-03-01 00:00:00.0)" in plan and "LessThan(date,2024-03-02 00:00:00.0)" in plan
    assert "ReadSchema: struct<account:string,date:timestamp,headline:string>" in plan
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert "partial_count" in plan


def test_day_in_a_time_zone_is_still_a_pushed_range(spark, sf001):
    plan = _plan(jobs.headlines_on_day(spark, sf001, day="2024-03-01", tz="Europe/Amsterdam"))
    assert "GreaterThanOrEqual(date,2024-02-29 23:00:00.0)" in plan


@pytest.mark.parametrize("name", ["read_posts", "quarantine_bad_posts", "clean_text", "clean_posts", "reannotate_headlines", "incremental_ingest"])
def test_no_python_in_the_hot_paths(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    plan = _plan(df)
    assert not any(node in plan for node in PYTHON_NODES)


def test_cursor_join_is_broadcast_at_runtime(spark, sf001):
    plan = _plan(jobs.posts_since_cursor(spark, sf001))
    assert "BroadcastHashJoin" in plan and "LeftSemi" in plan


def test_account_recency_order(spark, sf001):
    rows = jobs.sort_by_account_recency(spark, sf001).collect()
    keys = [(r["account"], -r["date"].timestamp(), -r["id"]) for r in rows]
    assert keys == sorted(keys)


def test_near_copy_bands_are_never_broadcast(spark):
    sets = spark.createDataFrame([(1, 0, [5, 6], b"x", 3), (2, 1, [5, 7], b"y", 3), (3, 2, [8, 9], b"z", 3)], "first long, node long, bands array<long>, marks binary, size long")
    shared = ngram_join.banded(sets)
    assert "Broadcast" not in _plan(shared)
    assert sorted((r["node"], r["band"], r["n"]) for r in shared.collect()) == [(0, 5, 2), (1, 5, 2)]
