"""DuckDB SQL that states what a job returns, over views named like the stored tables.

Each ``sql/<job>.sql`` file is an independent statement of one job's result, written for a
different engine; the test suite runs it and compares the rows with the Spark job. Jobs whose
result is approximate, random, or produced by an iterative or streaming process have none.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    folder = resources.files("tidings.plans").joinpath("sql")
    return sorted(p.name.removesuffix(".sql") for p in folder.iterdir() if p.name.endswith(".sql"))


def load(name: str) -> str:
    return resources.files("tidings.plans").joinpath("sql", f"{name}.sql").read_text(encoding="utf-8")


def all_sql() -> dict[str, str]:
    return {n: load(n) for n in names()}
