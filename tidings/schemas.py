"""Declared schemas of the stored tables and of the typed post rows.

Every table the jobs write or read is bound by column name against one of these, never by
position, and nothing is inferred from the data.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The seven entity columns of the fact table and the model label each one holds, in table order.
# LOC goes to ``places``, GPE to ``locations``.
ENTITY_COLUMNS = [
    ("locations", "GPE"),
    ("persons", "PERSON"),
    ("organisations", "ORG"),
    ("events", "EVENT"),
    ("groups", "NORP"),
    ("places", "LOC"),
    ("objects", "FAC"),
]
ENTITY_NAMES = [name for name, _ in ENTITY_COLUMNS]

COUNTER_COLUMNS = ["replies", "retweets", "likes", "quotes"]

_strings = T.ArrayType(T.StringType())

HEADLINES = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("account", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("date", T.TimestampType()),
        T.StructField("headline", T.StringType()),
        T.StructField("links", _strings),
        T.StructField("media", T.StringType()),
        *[T.StructField(c, T.IntegerType()) for c in COUNTER_COLUMNS],
        *[T.StructField(c, _strings) for c in ENTITY_NAMES],
    ]
)
HEADLINE_COLUMNS = HEADLINES.fieldNames()
# Columns the fact table requires to be present; ``id`` is its key.
HEADLINE_REQUIRED = ["id", "account", "url", "date", "headline"]

OUTLETS = T.StructType(
    [
        T.StructField("outlet", T.StringType()),
        T.StructField("outlet_id", T.IntegerType()),
        T.StructField("account", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("importance", T.StringType()),
        T.StructField("country", T.StringType()),
    ]
)
OUTLET_COLUMNS = OUTLETS.fieldNames()
OUTLET_REQUIRED = ["outlet", "account", "category", "importance", "country"]

FEED_LINES = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("account", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

GAZETTEER = T.StructType(
    [
        T.StructField("surface", T.StringType()),
        T.StructField("label", T.StringType()),
        T.StructField("lemma", T.StringType()),
    ]
)

ENTITY = T.StructType([T.StructField("label", T.StringType()), T.StructField("lemma", T.StringType())])
ENTITIES = T.ArrayType(ENTITY)

# Typed posts as read from landed lines (one row per readable line).
POSTS = T.StructType(
    [
        T.StructField("account", T.StringType()),
        T.StructField("file_path", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("id", T.LongType()),
        T.StructField("conversation_id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("date", T.TimestampType()),
        T.StructField("text", T.StringType()),
        T.StructField("links", _strings),
        T.StructField("media", T.StringType()),
        T.StructField("reply_count", T.IntegerType()),
        T.StructField("retweet_count", T.IntegerType()),
        T.StructField("like_count", T.IntegerType()),
        T.StructField("quote_count", T.IntegerType()),
    ]
)
POST_COLUMNS = POSTS.fieldNames()
POST_COUNTERS = ["reply_count", "retweet_count", "like_count", "quote_count"]
