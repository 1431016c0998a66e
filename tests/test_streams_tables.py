"""Stream counts equal their batch answers; table setup, loading, export and rewrites."""

import os

import pytest

from fixtures import OUTLETS, headline_row, outlets_df, ts
from tidings import schemas
from tidings.operators.writes import current_version, publish_version
from tidings.plans import reports
from tidings.streaming import counts as sc


def test_daily_counts_stream_equals_batch(spark, workdir):
    rows = [headline_row(i, a, f"2021-03-0{1 + i % 3} 1{i % 10}:00:00") for i, a in enumerate(["ochtend", "polder", "stad", "ghost"] * 5)]
    for k in range(2):
        part = [r for j, r in enumerate(rows) if j % 2 == k]
        spark.createDataFrame(part, schemas.HEADLINES).write.parquet(f"{workdir}/h/part={k}")
        q = sc.start_daily_counts(
            sc.headline_stream(spark, f"{workdir}/h").select(*schemas.HEADLINE_COLUMNS), outlets_df(spark),
            f"{workdir}/out", f"{workdir}/ckpt",
        )
        q.awaitTermination()
    got = {(r[0], r[1]): r[2] for r in sc.read_latest(spark, f"{workdir}/out", ["day", "country"]).collect()}
    table = spark.createDataFrame(rows, schemas.HEADLINES)
    want = {}
    for day in ("2021-03-01", "2021-03-02", "2021-03-03"):
        for c, n in reports.daily_country_counts(table, outlets_df(spark), day).collect():
            want[(ts(day + " 00:00:00").date(), c)] = n
    assert got == want


def test_a_failed_write_keeps_the_current_version(spark, workdir):
    df = spark.range(3)
    publish_version(spark, df, f"{workdir}/t", lambda d, p: d.write.parquet(p))
    before = current_version(spark, f"{workdir}/t")

    def fail(d, path):
        d.write.parquet(path)
        raise OSError("made-up failure")

    with pytest.raises(OSError):
        publish_version(spark, df, f"{workdir}/t", fail)
    assert current_version(spark, f"{workdir}/t") == before and current_version(spark, f"{workdir}/other") is None


def test_daily_counts_of_an_empty_stream(spark, workdir):
    spark.createDataFrame([], schemas.HEADLINES).write.parquet(f"{workdir}/h/part=0")
    q = sc.start_daily_counts(sc.headline_stream(spark, f"{workdir}/h").select(*schemas.HEADLINE_COLUMNS), outlets_df(spark),
                              f"{workdir}/out", f"{workdir}/ckpt")
    q.awaitTermination()
    out = sc.read_latest(spark, f"{workdir}/out", ["day", "country"], "day date, country string, n_headlines bigint")
    assert out.count() == 0 and out.columns == ["day", "country", "n_headlines"]


def test_daily_counts_of_a_table_in_a_folder(spark, sf001, workdir):
    from tidings import jobs

    spark.read.parquet(f"{sf001}/headlines.parquet").repartition(3).write.parquet(f"{workdir}/headlines.parquet")
    spark.read.parquet(f"{sf001}/outlets.parquet").write.parquet(f"{workdir}/outlets.parquet")
    one, many = jobs.stream_daily_counts(spark, sf001).collect(), jobs.stream_daily_counts(spark, workdir).collect()
    assert one and sorted(one) == sorted(many)


def test_component_search_raises_when_it_has_not_settled(spark):
    import pytest

    from tidings.operators.graph import connected_components

    chain = spark.createDataFrame([(i, i + 1) for i in range(40)], "src long, dst long")
    with pytest.raises(RuntimeError):
        connected_components(chain, max_rounds=1)
