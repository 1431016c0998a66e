"""Whitened embeddings against a dense computation."""

import numpy as np
import pytest

from tidings.llm import whitening
from tidings.llm.common import prepare

SCHEMA = "vec_id long, embedding array<float>, key string, x string, of string, n_rows long"


def table(spark, vectors):
    return spark.createDataFrame([(i, v, "x", "x", "x", 1) for i, v in vectors], SCHEMA)


@pytest.fixture(scope="module")
def vectors(spark):
    prepare(spark)
    draw = np.random.default_rng(2)
    mixed = draw.standard_normal((400, 6)) @ draw.standard_normal((6, 6))
    rows = [(i, v.astype("f4").tolist()) for i, v in enumerate(mixed)]
    # One vector holds a third of all rows.
    return rows + [(1000 + i, rows[0][1]) for i in range(200)]


@pytest.mark.parametrize("weight", ["1", "n_rows"])
def test_components_equal_a_dense_computation(spark, vectors, weight):
    odd = [(2000, None), (2001, []), (2002, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (2003, [float("nan")] * 6), (2004, [float("inf")] * 6), (2005, [1.0, 2.0]), (None, vectors[1][1])]
    found = whitening.whiten(table(spark, vectors + odd), n_components=4, weight=weight).toPandas()
    kept = [*vectors, odd[-1]]
    assert sorted(found.vec_id.fillna(-1)) == sorted(-1 if i is None else i for i, _ in kept)
    x = np.floor(64 * np.asarray([v for _, v in kept])).astype("i8") + 1_000_000
    fitted = x if weight == "n_rows" else np.unique(x, axis=0)
    n, sums = len(fitted), fitted.sum(0)
    values, axes = np.linalg.eigh(np.cov(fitted.T, bias=True))
    expected = (x - sums / n) @ axes[:, :-5:-1] / np.sqrt(values[:-5:-1])
    found = found.set_index(found.vec_id.fillna(-1))
    got = np.stack(found.whitened.loc[[-1 if i is None else i for i, _ in kept]])
    assert np.abs(np.abs(got) - np.abs(expected)).max() < 1e-9
    assert (np.sign(got * expected) == np.sign(got[0] * expected[0])).all()
    assert found.n.unique().tolist() == [n] and found.identity_error.max() < 1e-9
    assert [int(d) for d in found.deviation.loc[[i for i, _ in vectors]]] == ((n * x - sums) ** 2).sum(1)[:-1].tolist()
    assert np.allclose(found.explained.iloc[0], values[:-5:-1] / values.sum())


def test_tables_without_variance_or_rows(spark):
    same = whitening.whiten(table(spark, [(1, [1.0, 2.0]), (2, [1.0, 2.0])])).collect()
    assert [(r["whitened"], r["n"], r["deviation"]) for r in same] == [([], 1, 0)] * 2
    assert whitening.whiten(table(spark, [(1, None)])).count() == 0


def test_deviations_are_exact_beyond_64_bits():
    big = np.asarray([[1 << 40, -(1 << 41)], [1, 2]])
    assert whitening.squared_deviations(big) == [(1 << 80) + (1 << 82), 5]
