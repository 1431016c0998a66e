"""Data-quality checks as queries: constraint violations, dimension validation, feed health.

Each check returns the violations as rows instead of raising, so a job can quarantine them,
report them, or refuse to write when any exist.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings import schemas

_INT_MIN, _INT_MAX = -(2**31), 2**31 - 1


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def check_constraints(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Every rule a headline batch breaks: ``(rule, column, id)`` rows; none for a clean batch.

    * ``null_required``: one row per required column that is null in a row.
    * ``duplicate_key``: one row per id occurring more than once in the batch.
    * ``stored_key``: one row per batch id already stored.
    * ``int_overflow``: one row per counter outside the signed 32-bit range.
    """
    row_id = F.col("id").cast("bigint").alias("id")
    missing = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in schemas.HEADLINE_REQUIRED])
    nulls = batch.select(F.lit("null_required").alias("rule"), F.explode(F.array_compact(missing)).alias("column"), row_id)
    keys = batch.where(F.col("id").isNotNull()).groupBy("id").count()
    dup = keys.where(F.col("count") > 1).select(F.lit("duplicate_key").alias("rule"), F.lit("id").alias("column"), "id")
    # Only stored ids inside the batch's id range can clash; the range filter reaches the scan.
    lo, hi = batch.agg(F.min("id"), F.max("id")).collect()[0]
    in_range = stored.select("id").where(F.col("id").between(lo, hi)) if lo is not None else stored.select("id").limit(0)
    known = keys.select("id").join(in_range, "id", "left_semi")
    stored_key = known.select(F.lit("stored_key").alias("rule"), F.lit("id").alias("column"), "id")
    return _union([nulls, int_overflow(batch, schemas.COUNTER_COLUMNS), dup, stored_key])


def int_overflow(batch: DataFrame, columns: list[str]) -> DataFrame:
    """``(rule, column, id)`` per counter outside the signed 32-bit range."""
    large = F.array(*[F.when(~F.col(c).cast("bigint").between(_INT_MIN, _INT_MAX), F.lit(c)) for c in columns])
    return batch.select(F.lit("int_overflow").alias("rule"), F.explode(F.array_compact(large)).alias("column"), F.col("id").cast("bigint").alias("id"))


# ---------------------------------------------------------------------------------------------
# The outlet dimension


def validate_outlets(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(valid, rejects)`` of outlet rows keyed by account.

    Exact repeated rows count once. A row missing a required value is rejected with
    ``missing_value``; two distinct complete rows sharing an account are both rejected with
    ``duplicate_key``. Values are kept exactly as given.
    """
    distinct = rows.select(*schemas.OUTLET_COLUMNS).distinct()
    complete = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in schemas.OUTLET_REQUIRED])
    missing = distinct.where(~complete).withColumn("reason", F.lit("missing_value"))
    ok = distinct.where(complete)
    counts = ok.groupBy("account").agg(F.count(F.lit(1)).alias("_n"))
    keyed = ok.join(counts, "account").select(*schemas.OUTLET_COLUMNS, "_n")
    valid = keyed.where(F.col("_n") == 1).select(*schemas.OUTLET_COLUMNS)
    clash = keyed.where(F.col("_n") > 1).select(*schemas.OUTLET_COLUMNS).withColumn("reason", F.lit("duplicate_key"))
    return valid, missing.unionByName(clash)


def distinct_outlets(outlets: DataFrame) -> DataFrame:
    """The dimension with exact repeated rows once, as joins with it count them."""
    return outlets.select(*schemas.OUTLET_COLUMNS).distinct()


def unknown_accounts(headlines: DataFrame, feed: DataFrame, outlets: DataFrame) -> DataFrame:
    """Accounts in stored or landed rows that no outlet has, with a case-insensitive near match."""
    stored = headlines.groupBy("account").agg(F.count(F.lit(1)).alias("n_stored"))
    landed = feed.groupBy("account").agg(F.count(F.lit(1)).alias("n_landed"))
    seen = stored.join(landed, "account", "full").na.fill(0, ["n_stored", "n_landed"])
    known = outlets.select("account").distinct()
    unknown = seen.join(known, "account", "left_anti")
    folded = known.groupBy(F.lower("account").alias("_folded")).agg(F.min("account").alias("case_match"))
    return unknown.join(folded, F.lower(unknown["account"]) == folded["_folded"], "left").select(
        "account", "n_stored", "n_landed", "case_match"
    )


def gazetteer_conflicts(gazetteer: DataFrame) -> DataFrame:
    """Findings about the entity dictionary: ``(finding, surface, n)`` with n the rows involved."""
    g = gazetteer.select("surface", "label", "lemma")
    multi_label = (
        g.groupBy("surface")
        .agg(F.count_distinct("label").alias("_k"), F.count(F.lit(1)).alias("n"))
        .where(F.col("_k") >= 2)
        .select(F.lit("multi_label").alias("finding"), "surface", "n")
    )
    multi_lemma = (
        g.groupBy("surface", "label")
        .agg(F.count_distinct("lemma").alias("_k"), F.count(F.lit(1)).alias("n"))
        .where(F.col("_k") >= 2)
        .groupBy("surface")
        .agg(F.sum("n").alias("n"))
        .select(F.lit("multi_lemma").alias("finding"), "surface", "n")
    )
    per_surface = g.groupBy("surface").agg(F.count(F.lit(1)).alias("_rows"))
    folded = per_surface.groupBy(F.lower("surface").alias("_f")).agg(F.count(F.lit(1)).alias("_variants"))
    case_variant = (
        per_surface.join(folded, F.lower(per_surface["surface"]) == folded["_f"])
        .where(F.col("_variants") >= 2)
        .select(F.lit("case_variant").alias("finding"), "surface", F.col("_rows").alias("n"))
    )
    blank_edges = per_surface.where(F.col("surface") != F.regexp_replace("surface", r"(?U)^\s+|\s+$", "")).select(
        F.lit("blank_edges").alias("finding"), "surface", F.col("_rows").alias("n")
    )
    repeated = (
        g.groupBy("surface", "label", "lemma")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= 2)
        .groupBy("surface")
        .agg(F.sum("n").alias("n"))
        .select(F.lit("repeated_row").alias("finding"), "surface", "n")
    )
    return _union([multi_label, multi_lemma, case_variant, blank_edges, repeated]).select(
        "finding", "surface", F.col("n").cast("bigint").alias("n")
    )


# ---------------------------------------------------------------------------------------------
# The landing zone


def duplicate_landings(feed: DataFrame, posts: DataFrame) -> DataFrame:
    """Lines landed more than once, and posts landed under several files."""
    repeated = (
        feed.groupBy("file_path", "line_no")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .select(F.lit("repeated_line").alias("kind"), "file_path", "line_no", F.lit(None).cast("bigint").alias("id"), "n")
    )
    per_id = posts.groupBy("id").agg(
        F.count_distinct("file_path").alias("n"),
        F.min(F.struct("landed_at", "file_path")).alias("_first"),
    )
    refetched = per_id.where(F.col("n") >= 2).select(
        F.lit("refetched").alias("kind"),
        F.col("_first.file_path").alias("file_path"),
        F.lit(None).cast("int").alias("line_no"),
        "id",
        "n",
    )
    return repeated.unionByName(refetched)


def feed_quality_report(classified: DataFrame) -> DataFrame:
    """Rows per landed UTC day, account and outcome ('ok' or the reject reason)."""
    return classified.groupBy(
        F.to_date("landed_at").alias("day"), "account", F.coalesce("reason", F.lit("ok")).alias("outcome")
    ).agg(F.count(F.lit(1)).alias("n_rows"))
