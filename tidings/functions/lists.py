"""Lists of texts as the brace literals that relational databases keep in text columns."""

from __future__ import annotations

from pyspark.sql import functions as F


def brace_literal(arr):
    """Array -> relational text literal: '{a,"b c"}'; null stays null, [] gives '{}'.

    An element is double-quoted when it is empty, equals NULL in any case, or holds white
    space, a comma, a brace, a double quote or a backslash; inside quotes, '"' and '\\' get
    a backslash.
    """
    def element(x):
        escaped = F.regexp_replace(F.regexp_replace(x, r"\\", r"\\\\"), '"', '\\\\"')
        needs = (x == "") | (F.upper(x) == "NULL") | x.rlike(r'[\s,{}"\\]')
        return F.when(x.isNull(), F.lit("NULL")).when(needs, F.concat(F.lit('"'), escaped, F.lit('"'))).otherwise(x)

    return F.when(arr.isNull(), F.lit(None).cast("string")).otherwise(
        F.concat(F.lit("{"), F.array_join(F.transform(arr, element), ","), F.lit("}"))
    )


def brace_array(text):
    """Relational text literal -> array of strings, the inverse of ``brace_literal``."""
    # An element is quoted, with backslashes before quotes and backslashes, or plain.
    # Possessive repeats keep long elements off the matcher's stack.
    element = r'(?s)[{,]\s*("(?:[^"\\]|\\.)*+"|[^",{}]++)'
    parts = F.regexp_extract_all(text, F.lit(element), F.lit(1))

    def value(x):
        inner = F.regexp_replace(F.substring(x, F.lit(2), F.length(x) - 2), r"(?s)\\(.)", "$1")
        return F.when(x.startswith('"'), inner).when(F.upper(x) != "NULL", x)

    return F.when(text.isNotNull(), F.transform(parts, value))
