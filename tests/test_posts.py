"""Reading landed lines: typed posts and the first reject reason of every unreadable line."""

import json

import pytest

from fixtures import ts
from tidings import schemas
from tidings.sources import posts


def _feed(spark, values):
    rows = [("landing/posts/account=a/poll=1/x.jsonl", i, "a", ts("2024-03-01 00:00:00"), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, schemas.FEED_LINES)


GOOD = {"id": 1, "url": "u", "date": "2024-03-01T10:00:00+01:00", "renderedContent": "t", "likeCount": 5}


def _with(**kw):
    d = dict(GOOD)
    for k, v in kw.items():
        if v is ...:
            d.pop(k, None)
        else:
            d[k] = v
    return json.dumps(d)


# Invented landed lines, one per reject reason, plus readable variants.
CASES = [
    ("", "malformed"),
    ('{"id": 1, "url": "u", "date": "2024-03-01T10:00', "malformed"),
    ("[1, 2]", "malformed"),
    (_with(id=...), "missing_id"),
    (_with(id=None), "missing_id"),
    (_with(id="1"), "bad_id"),
    (_with(id=1.5), "bad_id"),
    (_with(date=...), "missing_date"),
    (_with(date="gisteren 10:00"), "bad_date"),
    (_with(date="Tue Mar 12 10:00:00 2024"), "bad_date"),
    (_with(date=20240301), "bad_date"),
    (_with(url=...), "missing_url"),
    (_with(likeCount=3_000_000_000), "bad_counter"),
    (_with(likeCount="5"), "bad_counter"),
    (_with(id="x", date=...), "bad_id"),
    (_with(), None),
    (_with(likeCount=None, replyCount=...), None),
    (_with(date="2024-03-01T10:00:00"), None),
    (_with(date="2024-03-01T09:00:00Z", renderedContent=None), None),
    (_with() + " trailing", "malformed"),
    (_with() + _with(id=2), "malformed"),
    (_with() + "} x", "malformed"),
    (_with()[:-1] + ', "id": 7}', None),
    (_with(date="2024-03-01T10:00Z"), None),
    (_with(date="2024-03-01T10:00"), None),
]


def test_reject_reasons(spark):
    feed = _feed(spark, [v for v, _ in CASES])
    got = {r["line_no"]: r["reason"] for r in posts.quarantine_bad_posts(feed).collect()}
    for i, (_, reason) in enumerate(CASES):
        assert got.get(i) == reason, (CASES[i][0], got.get(i))


def test_typed_fields(spark):
    feed = _feed(spark, [v for v, _ in CASES])
    rows = {r["line_no"]: r for r in posts.read_posts(feed).collect()}
    assert set(rows) == {i for i, (_, reason) in enumerate(CASES) if reason is None}
    first = rows[15]
    assert first["id"] == 1 and first["like_count"] == 5 and first["reply_count"] is None
    assert first["date"] == ts("2024-03-01 09:00:00").replace(tzinfo=None)
    assert rows[17]["date"] == ts("2024-03-01 10:00:00").replace(tzinfo=None)
    assert rows[18]["text"] is None and rows[18]["media"] is None


def test_media_is_json_text(spark):
    line = _with(media=[{"type": "photo", "fullUrl": "f"}])
    (row,) = posts.read_posts(_feed(spark, [line])).collect()
    assert json.loads(row["media"]) == [{"type": "photo", "fullUrl": "f"}]


def test_wide_counters_keep_large_values(spark):
    line = _with(likeCount=3_000_000_000)
    rows = posts.classify_lines(_feed(spark, [line]), wide_counters=True).collect()
    assert rows[0]["reason"] is None and rows[0]["like_count"] == 3_000_000_000


@pytest.mark.parametrize("likes", ["many", 1.5, 10**20, True])
def test_wide_counters_are_integers_all_the_same(spark, likes):
    rows = posts.classify_lines(_feed(spark, [_with(likeCount=likes)]), wide_counters=True).collect()
    assert rows[0]["reason"] == "bad_counter"
