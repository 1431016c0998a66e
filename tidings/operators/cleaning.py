"""Typed posts -> the 18 columns of the headlines fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings import schemas
from tidings.functions.text import clean_text
from tidings.operators.entities import entities_by_label, with_entities

# Post counter column -> fact table counter column, in table order.
COUNTER_NAMES = dict(zip(schemas.POST_COUNTERS, schemas.COUNTER_COLUMNS))


def clean_posts(posts: DataFrame, gazetteer: DataFrame, unique_ids: bool = False, work_dir: str | None = None) -> DataFrame:
    """The 18 headline columns for every post row; no row is dropped or merged.

    The text is cleaned (null becomes ''), media becomes JSON text with the text 'null' for
    none, counters are renamed, and the seven entity columns hold the dictionary lemmas found
    in the cleaned headline. Counters keep their input type, so a batch read with 64-bit
    counters can still be checked for overflow before it is written.

    With ``unique_ids`` (a batch already reduced to one row per id) the annotation joins on
    the id, reusing the batch's partitioning. Otherwise it joins on the landed line
    ``(file_path, line_no)``, whose copies are identical, so no key is hot however often one
    text repeats; without those columns it joins on the cleaned text, which determines the
    entities.

    Both the entity search and the output need the cleaned rows. With ``work_dir``, a folder that
    doesn't exist yet, they are stored there and not computed twice.
    """
    lines = {"file_path", "line_no"} <= set(posts.columns)
    rows = posts.select(
        "id",
        "account",
        "url",
        "date",
        clean_text(F.col("text")).alias("headline"),
        "links",
        F.coalesce(F.col("media"), F.lit("null")).alias("media"),
        *[F.col(src).alias(dst) for src, dst in COUNTER_NAMES.items()],
        *([F.struct("file_path", "line_no").alias("_line")] if lines and not unique_ids else []),
    )
    if work_dir is not None:
        rows.write.parquet(work_dir)
        rows = posts.sparkSession.read.schema(rows.schema).parquet(work_dir)
    if unique_ids:
        annotated = with_entities(rows, gazetteer, key_col="id", text_col="headline")
    elif lines:
        annotated = with_entities(rows, gazetteer, key_col="_line", text_col="headline")
    else:
        annotated = with_entities(rows, gazetteer, key_col="headline", text_col="headline")
    return annotated.select(
        "id", "account", "url", "date", "headline", "links", "media", *schemas.COUNTER_COLUMNS,
        *entities_by_label(F.col("entities")),
    )
