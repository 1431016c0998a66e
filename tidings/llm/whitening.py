"""Whitening of embeddings: uncorrelated components of unit variance, fitted once per distinct vector.

Vectors are rounded to a grid of whole numbers, on which near-identical ones coincide. Equal grid
vectors are grouped, the covariance is a weighted sum of centred outer products over the groups, and
each distinct vector is projected once; its rows then take the result by key.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.llm.common import map_arrow, stored

#: Distinct vectors that hold more than this share of the rows, at most a thousand, are joined by broadcast.
HEAVY_SHARE = 0.001


@dataclass(frozen=True)
class Whitener:
    """Mean and scaled components of the fitted vectors, and how well they whiten them."""

    n: int  # total weight of the fit
    sums: np.ndarray  # per dimension, exact
    axes: np.ndarray  # dimensions x components, each a unit eigenvector over the root of its eigenvalue
    explained: np.ndarray
    identity_error: float


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("x").values.to_numpy()[batch.column("x").offsets[0].as_py() : batch.column("x").offsets[-1].as_py()].reshape(batch.num_rows, -1)


def _moments(vectors: DataFrame, centre: np.ndarray, axes: np.ndarray | None, weight: str) -> np.ndarray:
    """Weighted sum of the outer products of centred vectors, projected on ``axes`` if given."""
    size = len(centre) if axes is None else axes.shape[1]

    def products(batches):
        total = np.zeros((size, size))
        for batch in batches:
            if batch.num_rows:
                x, w = _matrix(batch) - centre, batch.column("w").to_numpy()
                x = x if axes is None else x @ axes
                total += (x * w[:, None]).T @ x
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(np.arange(size), size), pa.int32()), pa.array(np.tile(np.arange(size), size), pa.int32()), pa.array(total.ravel())], names=["i", "j", "v"])

    out = np.zeros((size, size))
    sums = vectors.select("x", F.expr(weight).cast("double").alias("w")).mapInArrow(products, "i int, j int, v double").groupBy("i", "j").agg(F.sum("v").alias("v")).toPandas()
    out[sums.i, sums.j] = sums.v
    return out


def fit(distinct: DataFrame, n_components: int, weight: str = "1") -> Whitener | None:
    """Components of largest variance over the rows of ``distinct`` (``x`` whole numbers, ``n_rows``).

    ``weight`` says how often a row counts: ``"1"`` or ``"n_rows"``. Components without variance are left out;
    without rows there is no result. The driver receives a covariance matrix, whose size depends on the dimensions alone.
    """
    per_dim = distinct.select(F.posexplode("x").alias("i", "v"), F.expr(weight).cast("long").alias("w")).groupBy("i").agg(F.sum(F.col("v") * F.col("w")).alias("s"), F.sum("w").alias("n")).orderBy("i").collect()
    if not per_dim:
        return None
    n, sums = per_dim[0]["n"], np.asarray([r["s"] for r in per_dim], "i8")
    centre = sums / n
    covariance = _moments(distinct, centre, None, weight) / n
    values, vectors = np.linalg.eigh((covariance + covariance.T) / 2)
    order = np.argsort(-values)[:n_components]
    order = order[values[order] > len(sums) * np.finfo(float).eps * max(values.max(), 0)]
    axes = vectors[:, order] / np.sqrt(values[order])
    error = np.abs(_moments(distinct, centre, axes, weight) / n - np.eye(len(order))).max(initial=0) if len(order) else 0.0
    return Whitener(n, sums, axes, values[order] / covariance.trace(), float(error))


def squared_deviations(d: np.ndarray) -> list[int]:
    """Sum of squares of every row of whole numbers, exact at any size."""
    if not d.size or int(np.abs(d).max()) ** 2 * d.shape[1] < 1 << 63:
        return (d * d).sum(1).tolist()
    return [sum(v * v for v in row) for row in d.tolist()]


def whiten(vectors: DataFrame, n_components: int = 16, steps: int = 64, shift: int = 1_000_000, weight: str = "1", id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``vec_id, whitened, n, deviation, explained, identity_error`` per usable row of ``vectors``.

    An entry ``c`` becomes ``floor(steps * c) + shift``. ``whitened`` holds the row's components, ``explained`` their shares of the
    variance, ``deviation`` the exact sum over dimensions of ``(n * x - sum of x) ** 2``, and ``identity_error`` the largest
    difference between the covariance of the whitened fit and the identity. With ``weight="1"`` each distinct vector counts once in the fit, with ``"n_rows"`` as often as it occurs.

    Rows whose vector is null, empty, or holds null or non-finite entries are dropped, and so are vectors of another length than the
    commonest (ties: the longer), as they lie in another space. Repeated rows and null ids stay. Without any variance ``whitened`` is empty.
    """
    v = F.col("v")
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("v")).where((F.size(v) > 0) & F.forall(v, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))))
    rows = rows.select("vec_id", F.transform(v, lambda c: F.floor(c * steps) + shift).alias("x"))
    keyed = rows.withColumn("key", F.unhex(F.md5(F.encode(F.array_join("x", ","), "UTF-8"))))
    schema = "vec_id long, whitened array<double>, n long, deviation decimal(38,0), explained array<double>, identity_error double"
    groups = stored(keyed.groupBy("key", "x").agg(F.count("*").alias("n_rows")), "vector-groups")
    sizes = groups.groupBy(F.size("x").alias("size")).agg(F.sum("n_rows").alias("n")).orderBy(F.desc("n"), F.desc("size")).first()
    if sizes is None:
        return vectors.sparkSession.createDataFrame([], schema)
    distinct = groups.where(F.size("x") == sizes["size"])
    model = fit(distinct, n_components, weight)
    centre = model.sums / model.n

    def project(batch: pa.RecordBatch) -> dict:
        x = _matrix(batch)
        return {"key": batch.column("key"), "n_rows": batch.column("n_rows"), "whitened": list((x - centre) @ model.axes), "deviation": list(map(str, squared_deviations(model.n * x - model.sums)))}

    done = stored(map_arrow(distinct, project, "key binary, n_rows long, whitened array<double>, deviation string"), "whitened-vectors").withColumnRenamed("key", "of")
    limit = sizes["n"] * HEAVY_SHARE
    heavy, ids = F.broadcast(done.where(F.col("n_rows") > limit)), keyed.select("vec_id", "key")
    joined = ids.join(heavy, F.col("key") == F.col("of")).unionByName(ids.join(F.broadcast(done.where(F.col("n_rows") > limit).select("of")), F.col("key") == F.col("of"), "left_anti").join(done.where(F.col("n_rows") <= limit), F.col("key") == F.col("of")))
    explained = F.array(*(F.lit(float(e)) for e in model.explained)).cast("array<double>")
    return joined.select("vec_id", "whitened", F.lit(model.n).cast("long").alias("n"), F.col("deviation").cast("decimal(38,0)").alias("deviation"), explained.alias("explained"), F.lit(model.identity_error).alias("identity_error"))
