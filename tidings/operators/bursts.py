"""Bursts of mentions: stretches of days on which a lemma is in the news far more than usual.

Every day is calm or bursting. A bursting day expects twice the lemma's usual share of the
headlines, and every start of a burst has a price, so short ripples stay calm. The cheapest
sequence of states is found by dynamic programming over the days, for many lemmas at once.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings import schemas
from tidings.functions.timefn import utc_day

#: Costs closer than this are equal.
TIE = 1e-9


def day_gains(mentions: np.ndarray, totals: np.ndarray, factor: float = 2.0) -> np.ndarray:
    """How much less each day costs when bursting: rows are lemmas, columns days."""
    share = mentions.sum(1, keepdims=True) / totals.sum()
    high = np.minimum(1.0, factor * share)
    with np.errstate(divide="ignore", invalid="ignore"):
        others = np.where(high < 1, (totals - mentions) * (np.log1p(-high) - np.log1p(-share)), np.where(totals > mentions, -np.inf, 0.0))
        return mentions * (np.log(high) - np.log(share)) + np.where(totals > mentions, others, 0.0)


def bursting_days(gains: np.ndarray, price: float) -> np.ndarray:
    """The states of the cheapest sequence, true for bursting; on ties that with the fewest bursting days."""
    n_rows, n_days = gains.shape
    cost, days = np.zeros((2, n_rows)), np.zeros((2, n_rows), "i8")
    cost[1] = np.inf
    back = np.zeros((2, n_rows, n_days), "i1")

    def better(a: tuple, b: tuple) -> np.ndarray:
        with np.errstate(invalid="ignore"):
            equal = (a[0] == b[0]) | (np.abs(a[0] - b[0]) <= TIE)
        return np.where(equal, a[1] < b[1], a[0] < b[0])

    for t in range(n_days):
        stop = better((cost[1], days[1]), (cost[0], days[0]))
        start = ~better((cost[1], days[1]), (cost[0] + price, days[0]))
        back[0, :, t], back[1, :, t] = stop, ~start
        calm = np.where(stop, cost[1], cost[0]), np.where(stop, days[1], days[0])
        burst = np.where(start, cost[0] + price, cost[1]) - gains[:, t], np.where(start, days[0], days[1]) + 1
        cost, days = np.stack([calm[0], burst[0]]), np.stack([calm[1], burst[1]])
    state = better((cost[1], days[1]), (cost[0], days[0])).astype("i8")
    states = np.zeros(gains.shape, bool)
    for t in range(n_days - 1, -1, -1):
        states[:, t] = state
        state = back[state, np.arange(n_rows), t]
    return states


def entity_bursts(headlines: DataFrame) -> DataFrame:
    """``lemma, start_day, end_day, n_headlines, strength`` of every burst.

    A headline counts once per lemma, whatever the label and however often it names it. ``strength``
    is what the burst's days would cost more if they were calm. Tasks hold one number per lemma and
    day; the driver holds one per calendar day.
    """
    day = utc_day(F.col("date")).alias("day")
    per_day = {r["day"]: r["n"] for r in headlines.groupBy(day).agg(F.count(F.lit(1)).alias("n")).collect()}
    first = min(per_day, default=dt.date(1970, 1, 1))
    n_days = (max(per_day, default=first) - first).days + 1
    totals = np.asarray([per_day.get(first + dt.timedelta(i), 0) for i in range(n_days)], float)
    lemmas = F.array_distinct(F.flatten(F.array_compact(F.array(*schemas.ENTITY_NAMES))))
    counts = headlines.select(F.date_diff(day, F.lit(first)).alias("t"), F.explode(lemmas).alias("lemma")).where("lemma is not null").groupBy("lemma", "t").agg(F.count(F.lit(1)).alias("n"))
    series = counts.groupBy("lemma").agg(F.collect_list("t").alias("t"), F.collect_list("n").alias("n"))
    rows_at_once = max(1, (1 << 22) // n_days)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, rows_at_once):
                batch = whole.slice(at, rows_at_once)
                mentions = np.zeros((batch.num_rows, n_days))
                for row, t, n in zip(mentions, batch.column("t"), batch.column("n")):
                    row[t.values.to_numpy()] = n.values.to_numpy()
                gains = day_gains(mentions, totals)
                states = np.pad(bursting_days(gains, math.log(n_days)).astype("i1"), ((0, 0), (1, 1)))
                (row, start), (_, end) = np.nonzero(np.diff(states) == 1), np.nonzero(np.diff(states) == -1)
                sums = [(mentions[r, a:b].sum(), gains[r, a:b].sum()) for r, a, b in zip(row, start, end)]
                days = [pa.array([first + dt.timedelta(int(i)) for i in d], pa.date32()) for d in (start, end - 1)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("lemma").take(pa.array(row)), *days, pa.array([int(n) for n, _ in sums], pa.int64()), pa.array([g for _, g in sums], pa.float64())],
                    names=["lemma", "start_day", "end_day", "n_headlines", "strength"],
                )

    return series.mapInArrow(find, "lemma string, start_day date, end_day date, n_headlines long, strength double")
