"""Column -> Column text functions: headline cleaning and token extraction.

All of them are built-in regular-expression expressions (Java regex), evaluated inside
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The cleaning patterns, applied in this order, each match replaced with nothing.
# Java flags: (?U) makes \s, \S and \b Unicode-aware, (?i) ignores case, (?u) folds case by
# Unicode rules, (?d) lets '.' match every character but '\n'.
LINKS = r"(?iU)(?:https?://|www\.)\S+|\b(?:[a-z0-9-]+\.)+[a-z]{2,}/\S*"
MENTIONS = r"@[A-Za-z0-9_]+"
RESERVED_WORDS = r"^(?:RT|FAV)\b"
SMILEYS = r"(?U)(?:^|\s)[:;=]-?[()DPp]+"
WHITESPACE_RUN = r"(?U)\s+"
# Newsroom boilerplate, one left-to-right pass, earliest alternative winning. There are no word
# boundaries on purpose: stored headlines were cleaned exactly this way.
BOILERPLATE = r"\[.*?]|liveblog|live|\||breaking|breaking news|(premium)"
BOILERPLATE_FLAGS = "(?iud)"


def clean_text(text: Column, boilerplate: str = BOILERPLATE) -> Column:
    """Clean a post text as stored headlines are cleaned; null becomes ''.

    Links, @mentions, a leading RT/FAV and ASCII smileys go first, then white space runs
    collapse to one blank and the ends are trimmed, then the boilerplate pattern is removed
    without trimming again, so a removed keyword may leave a loose blank.
    """
    out = F.coalesce(text, F.lit(""))
    for pattern in (LINKS, MENTIONS, RESERVED_WORDS, SMILEYS):
        out = F.regexp_replace(out, pattern, "")
    out = F.trim(F.regexp_replace(out, WHITESPACE_RUN, " "))
    return F.regexp_replace(out, BOILERPLATE_FLAGS + boilerplate, "")


# Hashtag: '#' then a run of Unicode letters, digits or '_'.
HASHTAG = r"#([\p{L}\p{Nd}_]+)"
# Mention of a handle in raw text.
MENTION = r"@([A-Za-z0-9_]+)"
# A repost starts with 'RT' followed by white space or '@', after leading white space.
REPOST = r"(?U)^\s*RT[\s@]"


def hashtags(text: Column) -> Column:
    """Lower-cased hashtags of a text, every occurrence, in text order."""
    return F.transform(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(HASHTAG), 1), F.lower)


def mentions(text: Column) -> Column:
    """Lower-cased @handles of a text, every occurrence, in text order."""
    return F.transform(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(MENTION), 1), F.lower)


def is_repost(text: Column) -> Column:
    return F.coalesce(text.rlike(REPOST), F.lit(False))


def word_set(headline: Column) -> Column:
    """Distinct lower-cased white-space tokens of a headline."""
    return F.array_distinct(
        F.filter(F.split(F.lower(F.coalesce(headline, F.lit(""))), r"(?U)\s+"), lambda w: w != "")
    )


def set_digest(words: Column) -> Column:
    """A 128-bit digest that stands for a sorted word set in groups and joins."""
    return F.unhex(F.md5(F.encode(F.array_join(words, " "), "UTF-8")))
