"""Helpers for comparing a Spark job's rows with a DuckDB statement of the same result."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

TABLES = ("feed_lines", "headlines", "outlets", "gazetteer", "archive_headlines", "counter_readings", "outlet_history", "takedowns")


def duckdb_rows(root: str, sql: str, time_zone: str = "UTC") -> tuple[list[str], list[tuple]]:
    import duckdb

    con = duckdb.connect()
    con.execute(f"SET TimeZone = '{time_zone}'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return ("ts", round(v.timestamp() * 1_000_000))
    if isinstance(v, dt.date):
        return ("d", v.isoformat())
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return round(f, 9) if abs(f) < 1e6 else float(f"{f:.12g}")
    if isinstance(v, int):
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    return v


def _json_value(v):
    import json

    if v is None:
        return None
    try:
        return ("json", json.dumps(json.loads(v, parse_int=float), sort_keys=True))
    except ValueError:
        return v


def normalise(rows, json_positions: tuple[int, ...] = ()) -> Counter:
    out = Counter()
    for r in rows:
        vals = list(r)
        for i in json_positions:
            vals[i] = _json_value(vals[i])
        out[tuple(_norm(x) for x in vals)] += 1
    return out


def diff(spark_rows, duck_rows, limit: int = 5, json_positions: tuple[int, ...] = ()) -> str:
    """Multiset difference of two row lists; columns at ``json_positions`` compare as JSON."""
    a, b = normalise(spark_rows, json_positions), normalise(duck_rows, json_positions)
    if a == b:
        return ""
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"spark {sum(a.values())} rows, duckdb {sum(b.values())} rows\nonly in spark: {only_a}\nonly in duckdb: {only_b}"
