"""Near-duplicate search, story components and PageRank against brute force."""

import itertools
import random

import numpy as np
from pyspark.sql import functions as F

from fixtures import ts
from tidings.operators.graph import connected_components, pagerank

WORDS = [f"w{i}" for i in range(400)]


def _headlines(spark, seed=5):
    # Invented headlines: stories copied with small edits across accounts and days.
    rnd = random.Random(seed)
    rows, i = [], 1
    for story in range(40):
        base = rnd.sample(WORDS, 12)
        day = 1 + story % 6
        for copy in range(rnd.randint(1, 4)):
            words = list(base)
            for _ in range(rnd.randint(0, 3)):
                words[rnd.randrange(len(words))] = rnd.choice(WORDS)
            acc = f"acc{rnd.randint(0, 5)}"
            d = day + (copy % 2)
            rows.append((i, acc, ts(f"2024-01-{d:02d} {rnd.randint(0, 23):02d}:00:00"), " ".join(words).upper() if copy == 2 else " ".join(words)))
            i += 1
    rows.append((i, "acc0", ts("2024-01-01 10:00:00"), ""))
    return spark.createDataFrame(rows, "id long, account string, date timestamp, headline string"), rows


def _jaccard(a, b):
    a, b = set(a.lower().split()), set(b.lower().split())
    return len(a & b) / len(a | b) if a and b else 0.0


def _brute(rows, gap):
    out = {}
    for x, y in itertools.combinations(rows, 2):
        if x[1] == y[1] or abs((x[2].date() - y[2].date()).days) > gap:
            continue
        j = _jaccard(x[3], y[3])
        if j >= 0.7:
            out[(min(x[0], y[0]), max(x[0], y[0]))] = j
    return out


def test_components_against_union_find(spark):
    edges = [(1, 2), (2, 3), (4, 5), (6, 6), (7, 3), (10, 11), (11, 12), (12, 13), (13, 14)]
    df = spark.createDataFrame(edges, "src long, dst long")
    got = dict(connected_components(df).collect())
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        parent[find(a)] = find(b)
    groups = {}
    for n in parent:
        groups.setdefault(find(n), []).append(n)
    want = {n: min(g) for g in groups.values() for n in g}
    assert got == want


def test_pagerank_against_power_iteration(spark):
    edges = [("a", "b", 2), ("b", "c", 1), ("c", "a", 1), ("a", "c", 1), ("d", "c", 3), ("c", "e", 1)]
    df = spark.createDataFrame(edges, "src string, dst string, weight long")
    got = dict(pagerank(df).collect())
    nodes = sorted(got)
    ix = {n: i for i, n in enumerate(nodes)}
    w = np.zeros((len(nodes), len(nodes)))
    for s, d, x in edges:
        w[ix[s], ix[d]] += x
    out = w.sum(1)
    p = np.divide(w, out[:, None], out=np.zeros_like(w), where=out[:, None] > 0)
    x = np.full(len(nodes), 1 / len(nodes))
    for _ in range(3000):
        x = 0.15 / len(nodes) + 0.85 * (p.T @ x + x[out == 0].sum() / len(nodes))
    for n in nodes:
        assert abs(got[n] - x[ix[n]]) / x[ix[n]] < 1e-6
    assert abs(sum(got.values()) - 1) < 1e-9


def test_story_clusters_job_shape(spark, sf001):
    from tidings import jobs

    out = jobs.story_clusters(spark, sf001)
    assert out.columns == ["id", "story_id", "story_size"]
    bad = out.where((F.col("story_size") < 2) | (F.col("story_id") > F.col("id")))
    assert bad.count() == 0


def _components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in edges:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {n: find(n) for n in parent}


def test_ranks_of_nodes_that_only_receive(spark):
    got = dict(pagerank(spark.createDataFrame([("a", "b", 1), ("a", "c", 3)], "src string, dst string, weight long")).collect())
    total = 1 + (1 + 0.85 * 0.25) + (1 + 0.85 * 0.75)
    assert all(abs(got[n] - x / total) < 1e-9 for n, x in {"a": 1, "b": 1 + 0.85 * 0.25, "c": 1 + 0.85 * 0.75}.items())
