"""Entity reports on a few invented headlines, with expected rows written by hand."""

import datetime as dt
import math

from fixtures import outlets_df, ts
from tidings import schemas
import pytest
from tidings.plans import entity_reports as er

DAY = dt.date(2021, 3, 1)


def _headlines(spark):
    # id, account, locations, persons: repeats, a null element and null arrays
    rows = [(1, "ochtend", ["Gent", "Gent"], ["Anna"]), (2, "ochtend", ["Gent", None], None), (3, "polder", None, ["Anna", "Gent"]), (4, "ghost", ["Gent"], ["Anna"])]
    return spark.createDataFrame([(i, a, "u", ts("2021-03-01 10:00:00"), "kop", [], "null", 1, 1, 1, 1, loc, per, None, None, None, None, []) for i, a, loc, per in rows], schemas.HEADLINES)


def test_timeline_counts_repeats_and_headlines(spark):
    got = sorted(map(tuple, er.entity_timeline(_headlines(spark), outlets_df(spark)).where("lemma is not null").collect()))
    assert got == [
        (DAY, "belgium", "locations", "Gent", 3, 2), (DAY, "belgium", "persons", "Anna", 1, 1),
        (DAY, "netherlands", "persons", "Anna", 1, 1), (DAY, "netherlands", "persons", "Gent", 1, 1),
    ]


def test_pairs_by_day_need_an_outlet_and_ignore_labels(spark):
    twice = outlets_df(spark).union(outlets_df(spark))
    got = sorted(map(tuple, er.entity_cooccurrence_by_day(_headlines(spark), twice).collect()))
    assert got == [(DAY, "belgium", "Anna", "Gent", 1), (DAY, "netherlands", "Anna", "Gent", 1)]


def test_outlet_similarity_is_the_cosine_of_mention_counts(spark):
    got = {(a, b): (n, s) for a, b, n, s in er.outlet_similarity(_headlines(spark)).collect()}
    assert set(got) == {("ghost", "ochtend"), ("ghost", "polder"), ("ochtend", "polder")}
    assert got["ghost", "polder"] == (2, 1.0)
    assert got["ghost", "ochtend"][0] == 2 and math.isclose(got["ghost", "ochtend"][1], 4 / math.sqrt(2 * 10))
