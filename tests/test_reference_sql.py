"""Every job that has a DuckDB statement of its result returns the same rows and columns."""

import pytest

from compare import diff, duckdb_rows
from tidings import jobs
from tidings.plans import reference_sql

NAMES = reference_sql.names()


def _check(spark, root, name, time_zone="UTC"):
    df = getattr(jobs, name)(spark, root)
    cols, expected = duckdb_rows(root, reference_sql.load(name), time_zone)
    assert list(df.columns) == cols
    media = tuple(i for i, c in enumerate(df.columns) if c == "media")
    problem = diff(df.collect(), expected, json_positions=media)
    assert not problem, problem


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, sf001, name):
    _check(spark, sf001, name)


@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    _check(spark, odd, name)


@pytest.mark.parametrize("name", NAMES)
def test_reference_sql_does_not_depend_on_the_duckdb_time_zone(spark, sf001, name):
    _check(spark, sf001, name, time_zone="Asia/Kolkata")
