"""Readers for the stored tables below one root folder (``<root>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings import schemas

_DECLARED = {
    "headlines": schemas.HEADLINES,
    "archive_headlines": schemas.HEADLINES,
    "outlets": schemas.OUTLETS,
    "feed_lines": schemas.FEED_LINES,
    "gazetteer": schemas.GAZETTEER,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a stored table with its declared schema, columns in declared order.

    Binding is by name: a Parquet file that carries extra columns or a different column order
    still yields exactly the declared columns. Filters and projections applied later reach the
    Parquet scan (pushed filters, pruned read schema).
    """
    schema = _DECLARED.get(name)
    df = spark.read.parquet(table_path(root, name))
    if schema is None:
        return df
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def outlets(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "outlets")


def feed_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "feed_lines")


def gazetteer(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "gazetteer")


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a scan that yields fewer partitions than the cluster has task slots.

    A small landing table stored in one file scans as one or two tasks, which would leave the
    JSON parsing on one or two cores. Large inputs already scan as many more partitions than
    slots and are returned unchanged, so no shuffle is added where it would cost.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(slots) if df.rdd.getNumPartitions() < slots else df
