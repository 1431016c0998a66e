"""Approximate jobs checked against exact answers within their stated error bounds."""

import math

from pyspark.sql import functions as F

from tidings import jobs
from tidings.plans import entity_reports


def test_heavy_hitters_bounds(spark, sf001):
    h = jobs._tables(spark, sf001, "headlines")[0]
    m = entity_reports.mentions(h.select(*[c for c in h.columns if c in entity_reports.schemas.ENTITY_NAMES]), [])
    exact = dict(m.groupBy("lemma").count().collect())
    n = sum(exact.values())
    got = dict(jobs.approx_top_entities(spark, sf001).collect())
    for lemma, c in exact.items():
        if c >= 0.01 * n:
            assert lemma in got
    for lemma, est in got.items():
        assert exact[lemma] >= 0.005 * n
        assert abs(est - exact[lemma]) <= 0.002 * n


def test_percentile_ranks(spark, sf001):
    h = jobs._tables(spark, sf001, "headlines")[0]
    likes = {}
    for r in h.where(F.col("likes").isNotNull()).select("account", "likes").collect():
        likes.setdefault(r[0], []).append(r[1])
    for r in jobs.engagement_percentiles(spark, sf001).collect():
        values = sorted(likes[r["account"]])
        n = len(values)
        assert r["n"] == n
        for q, est in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == est]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_distinct_estimates(spark, sf001):
    h, o = jobs._tables(spark, sf001, "headlines", "outlets")
    base = entity_reports.join_outlets(h, o).withColumn("day", F.to_date("date"))
    m = entity_reports.mentions(base, ["day", "country"])
    exact = {(r[0], r[1]): r[2] for r in m.groupBy("day", "country").agg(F.count_distinct("lemma")).collect()}
    got = {(r[0], r[1]): r[2] for r in jobs.approx_distinct_entities(spark, sf001).collect()}
    assert set(got) == set(exact)
    errors = [abs(got[k] - exact[k]) / exact[k] for k in exact]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_sample_is_stratified_and_repeatable(spark, sf001):
    a = jobs.sample_headlines_by_country(spark, sf001, fraction=0.2, seed=3)
    b = jobs.sample_headlines_by_country(spark, sf001, fraction=0.2, seed=3)
    assert sorted(r[0] for r in a.select("id").collect()) == sorted(r[0] for r in b.select("id").collect())
    assert a.groupBy("id").count().where("count > 1").count() == 0
    joined = jobs.join_outlets(spark, sf001).dropDuplicates(["id"])
    sizes = dict(joined.groupBy("country").count().collect())
    kept = dict(a.groupBy("country").count().collect())
    for country, n in sizes.items():
        mean, sd = 0.2 * n, math.sqrt(n * 0.2 * 0.8)
        assert abs(kept.get(country, 0) - mean) <= 4 * sd + 1
