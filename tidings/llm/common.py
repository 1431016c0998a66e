"""What the operators of this package share: session settings, folds, Arrow helpers."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.session import checkpoint_root, stored

__all__ = ["fold", "map_arrow", "prepare", "stored"]


def prepare(spark: SparkSession) -> SparkSession:
    """Adaptive execution, UTC, a shared checkpoint folder, and Arrow batches small enough for long texts."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    checkpoint_root(spark)
    return spark


def fold(key: Column, n: int) -> Column:
    """Stable fold of a row: crc32 of the key as text, modulo ``n``; null for a null key."""
    return F.pmod(F.crc32(F.encode(key.cast("string"), "UTF-8")), F.lit(n))


def map_arrow(df: DataFrame, rows: Callable[[pa.RecordBatch], dict], schema: str) -> DataFrame:
    """``rows`` turns each Arrow batch into ``{column: values}``; batches are handled one by one."""
    target = df.sparkSession.createDataFrame([], schema).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow = to_arrow_schema(target)
        for batch in batches:
            if batch.num_rows:
                out = rows(batch)
                yield pa.RecordBatch.from_arrays(
                    [v if isinstance(v, pa.Array) else pa.array(v, f.type) for f, v in zip(arrow, (out[f.name] for f in arrow))], schema=arrow
                )

    return df.mapInArrow(run, schema)
