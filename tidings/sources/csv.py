"""Channel files: the outlet dimension as UTF-8 CSV with a header."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings import schemas


def read_outlets_csv(spark: SparkSession, path: str | list[str], quote: str = '"', columns: list[str] | None = None) -> DataFrame:
    """Typed outlet rows from channel CSV files with a header line, bound to the declared schema.

    ``quote`` is the quote character (the original files were read with both ' and "). Empty
    fields become null; other values are kept exactly, blanks included. ``columns`` selects a
    subset, which the CSV reader prunes at the scan.
    """
    df = (
        spark.read.schema(schemas.OUTLETS)
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("quote", quote)
        .option("escape", quote)
        .option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("enforceSchema", False)
        .csv(path)
    )
    return df.select(*(columns or schemas.OUTLET_COLUMNS))


def read_csv_tree(spark: SparkSession, roots: list[str], quote: str = '"') -> DataFrame:
    """Every ``*.csv`` file below any of ``roots``, recursively, with each row's ``file_path``.

    Only names ending in ``.csv`` are read; a name merely containing '.csv' is skipped. Every
    root is scanned, in one multi-path read.
    """
    df = (
        spark.read.schema(schemas.OUTLETS)
        .option("header", True)
        .option("encoding", "UTF-8")
        .option("quote", quote)
        .option("escape", quote)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", "*.csv")
        .csv(roots)
    )
    return df.select(*schemas.OUTLET_COLUMNS, F.col("_metadata.file_path").alias("file_path"))


def write_outlets_csv(outlets: DataFrame, path: str, quote: str = '"') -> None:
    """Write outlet rows as one UTF-8 channel file with a header (null as an empty field)."""
    (
        outlets.select(*schemas.OUTLET_COLUMNS)
        .coalesce(1)
        .write.option("header", True)
        .option("quote", quote)
        .option("escape", quote)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("emptyValue", quote + quote)
        .mode("errorifexists")
        .csv(path)
    )
