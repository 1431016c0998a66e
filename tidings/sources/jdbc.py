"""The fact table and the dimension in a relational database, through Spark's JDBC source.

A caller passes the JDBC URL and connection properties (user, password, driver class); the
database driver jar must be on the cluster's classpath. Reads split on a numeric column when
bounds are given, so a large table is read by many tasks. Tables that keep lists as text literals
load into the same typed columns as those with array columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidings import schemas
from tidings.functions.lists import brace_array, brace_literal

_SCHEMAS = {"headlines": schemas.HEADLINES, "outlets": schemas.OUTLETS}


def read_jdbc(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str],
    split_column: str | None = None,
    bounds: tuple[int, int] | None = None,
    partitions: int = 64,
) -> DataFrame:
    """A stored table read over JDBC, cast to its declared schema by column name."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).options(**properties)
    if split_column and bounds:
        reader = (
            reader.option("partitionColumn", split_column)
            .option("lowerBound", bounds[0])
            .option("upperBound", bounds[1])
            .option("numPartitions", partitions)
        )
    return as_declared(reader.load(), table)


def as_declared(rows: DataFrame, table: str) -> DataFrame:
    """``rows`` of a database table in the columns and types declared for it; unknown tables stay as they are."""
    schema = _SCHEMAS.get(table.split(".")[-1].strip('"').lower())
    if schema is None:
        return rows
    given = dict(rows.dtypes)

    def value(f: T.StructField) -> Column:
        is_text_list = isinstance(f.dataType, T.ArrayType) and given[f.name] == "string"
        return (brace_array(F.col(f.name)) if is_text_list else F.col(f.name)).cast(f.dataType).alias(f.name)

    return rows.select(*[value(f) for f in schema.fields])


def with_text_lists(rows: DataFrame) -> DataFrame:
    """``rows`` with every list of texts as a literal, for tables that keep lists in text columns."""
    return rows.select(*[(brace_literal(F.col(c)) if t == "array<string>" else F.col(c)).alias(c) for c, t in rows.dtypes])


def append_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str], batch_size: int = 10_000, text_lists: bool = False) -> None:
    """Append rows by column name in batched inserts; ``text_lists`` for tables that keep lists in text columns.

    Spark commits each partition separately, so validate the batch first (``check_constraints``)
    and prefer loading into a staging table that the database swaps in, when readers must not
    see half a batch.
    """
    (
        (with_text_lists(df) if text_lists else df).write.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("batchsize", batch_size)
        .options(**properties)
        .mode("append")
        .save()
    )
