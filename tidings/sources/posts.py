"""Landed JSON-lines posts -> typed post rows, plus a rejects side output with a reason.

Each landed line is parsed once into Spark's semi-structured VARIANT, which keeps the JSON type
of every field. That lets the reader tell an integer id from a quoted one, or a 32-bit counter
from a larger one, without any Python: every check below is a built-in JVM expression and the
whole parse stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidings import schemas
from tidings.functions.plan import computed_once

# Reject reasons, in the order they are checked; the first that applies is reported.
REASONS = ["malformed", "missing_id", "bad_id", "missing_date", "bad_date", "missing_url", "bad_counter"]

# JSON counter fields and the post columns they fill, in post order.
JSON_COUNTERS = [
    ("replyCount", "reply_count"),
    ("retweetCount", "retweet_count"),
    ("likeCount", "like_count"),
    ("quoteCount", "quote_count"),
]

# An ISO-8601 date-time: date, 'T' (or a blank), time with optional seconds and fraction, and an
# optional offset. No offset means UTC.
ISO_DATETIME = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?$"

_INTEGRAL = ("TINYINT", "SMALLINT", "INT", "BIGINT")
_INT_MIN, _INT_MAX = -(2**31), 2**31 - 1


def _field(path: str) -> Column:
    return F.expr(f"variant_get(v, '$.{path}')")


def _absent(field: Column) -> Column:
    """True when the JSON field is missing or JSON null."""
    return field.isNull() | F.call_function("is_variant_null", field)


def _json_type(field: Column) -> Column:
    return F.call_function("schema_of_variant", field)


def _is_integral(field: Column) -> Column:
    return _json_type(field).isin(*_INTEGRAL)


def _counter_ok(field: Column, wide: bool) -> Column:
    """Missing, null or an integer, of 32 bits unless ``wide``."""
    if wide:
        return _absent(field) | _is_integral(field)
    as_long = F.call_function("try_variant_get", field, F.lit("$"), F.lit("bigint"))
    return _absent(field) | (_is_integral(field) & as_long.between(_INT_MIN, _INT_MAX))


def _whole_document(value: Column) -> Column:
    """``value`` as VARIANT, null unless it is one JSON document and nothing else.

    The parser stops after the first document of a text. Inside an object that goes on after the
    document, anything left over breaks the syntax or hides the mark that follows.
    """
    mark = F.length(value)
    wrapped = F.call_function("try_parse_json", F.concat(F.lit('{"v":'), value, F.lit(',"end":'), mark, F.lit("}")))
    ended = F.call_function("try_variant_get", wrapped, F.lit("$.end"), F.lit("bigint")) == mark
    return F.when(ended, F.call_function("try_variant_get", wrapped, F.lit("$.v"), F.lit("variant")))


def classify_lines(feed: DataFrame, wide_counters: bool = False) -> DataFrame:
    """Every feed row with its parsed fields and ``reason`` (null for a readable post).

    Output columns: the four feed columns, ``reason`` and the typed post fields of
    ``schemas.POSTS``. Parsed fields of a rejected row are not meaningful.

    ``wide_counters`` accepts any 64-bit integer as a counter, for checking a batch against the
    table's 32-bit columns before writing it. Other counters are rejected all the same.
    """
    # Of a repeated key the last value counts, as in most JSON readers.
    feed.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # Each line is parsed exactly once, however many checks and fields read the document.
    parsed = feed.select(
        "file_path", "line_no", "account", "landed_at",
        F.col("value").rlike(r"^\s*\{").alias("_object"),
        computed_once(_whole_document(F.col("value"))).alias("v"),
    )
    vid, vdate, vurl = _field("id"), _field("date"), _field("url")
    date_text = F.call_function("try_variant_get", vdate, F.lit("$"), F.lit("string"))
    # Spark reads an offset only after seconds.
    full_text = F.regexp_replace(date_text, r"^(.{10}[T ]\d{2}:\d{2})(?=Z|[+-]|$)", "$1:00")
    date_ts = F.when(date_text.rlike(ISO_DATETIME), F.try_to_timestamp(full_text))
    counters_ok = None
    for name, _ in JSON_COUNTERS:
        ok = _counter_ok(_field(name), wide_counters)
        counters_ok = ok if counters_ok is None else counters_ok & ok
    url_is_text = _json_type(vurl) == F.lit("STRING")
    reason = (
        F.when(F.col("v").isNull() | ~F.col("_object"), F.lit("malformed"))
        .when(_absent(vid), F.lit("missing_id"))
        .when(~_is_integral(vid), F.lit("bad_id"))
        .when(_absent(vdate), F.lit("missing_date"))
        .when((_json_type(vdate) != F.lit("STRING")) | date_ts.isNull(), F.lit("bad_date"))
        .when(_absent(vurl) | ~url_is_text, F.lit("missing_url"))
        .when(~counters_ok, F.lit("bad_counter"))
    )
    media = _field("media")
    return parsed.select(
        "file_path", "line_no", "account", "landed_at",
        reason.alias("reason"),
        F.expr("try_variant_get(v, '$.id', 'bigint')").alias("id"),
        F.expr("try_variant_get(v, '$.conversationId', 'bigint')").alias("conversation_id"),
        F.expr("try_variant_get(v, '$.url', 'string')").alias("url"),
        date_ts.alias("date"),
        F.expr("try_variant_get(v, '$.renderedContent', 'string')").alias("text"),
        F.expr("try_variant_get(v, '$.tcooutlinks', 'array<string>')").alias("links"),
        F.when(~_absent(media), F.to_json(media)).alias("media"),
        *[_counter(name, wide_counters).alias(col) for name, col in JSON_COUNTERS],
    )


def _counter(name: str, wide: bool) -> Column:
    if not wide:
        return F.expr(f"try_variant_get(v, '$.{name}', 'int')")
    field = _field(name)
    return F.when(_is_integral(field), F.call_function("try_variant_get", field, F.lit("$"), F.lit("bigint")))


def read_posts(feed: DataFrame) -> DataFrame:
    """Typed posts: one row per readable landed line, repeats and refetches kept."""
    return classify_lines(feed).where(F.col("reason").isNull()).select(*schemas.POST_COLUMNS)


def rejects(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reason").isNotNull()).select(
        "file_path", "line_no", "account", "landed_at", "reason"
    )


def quarantine_bad_posts(feed: DataFrame) -> DataFrame:
    """Every landed row that cannot become a post, with the first reason that applies."""
    return rejects(classify_lines(feed))
