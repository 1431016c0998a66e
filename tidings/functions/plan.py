"""Plan-shaping helpers for expensive per-row values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def computed_once(value: Column) -> Column:
    """``value`` emitted by a one-element generator, for use as its own column in a select.

    The optimizer inlines a projected expression into every place that uses it, including
    each branch of a CASE and every call of a lambda. For an expensive value (a parsed JSON
    document, a token array, a MinHash signature) that means recomputing it many times per
    row. A generator's output is an attribute the optimizer cannot inline or push filters
    below, so the value is computed exactly once per row. Only one may appear per select.
    """
    return F.explode(F.array(value))


# Join sides up to this many rows are broadcast to every task.
BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast if it holds at most ``max_rows`` rows; a larger side is shuffled."""
    return F.broadcast(df) if df.count() <= max_rows else df


def shuffled(df: DataFrame) -> DataFrame:
    """``df`` marked so that a join shuffles and sorts its sides instead of broadcasting one.

    The planner guesses sizes from column types: a list counts as one element, and a parsed JSON
    document makes the columns beside it look small. A side that grows with the posts or documents
    can so pass for a small one, and building its broadcast overfills the driver.
    """
    return df.hint("merge")
