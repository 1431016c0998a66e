"""Small invented tables for the cursor, ingest and report cases."""

from __future__ import annotations

import datetime as dt
import json

from tidings import schemas

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


OUTLETS = [
    ("Ochtendblad", 1, "ochtend", "newspaper", "national", "belgium"),
    ("Stadskrant", 2, "stad", "newspaper", "free paper", "belgium"),
    ("Polder TV", 3, "polder", "tv", "regional", "netherlands"),
    ("World Wire", 4, "wire", "organisation", "international", "international"),
]

STORED = [
    (10, "ochtend", "2021-03-01 09:00:00"),
    (11, "ochtend", "2021-03-01 10:00:00"),
    (20, "polder", "2021-02-28 23:30:00"),
    (90, "ghost", "2021-03-01 08:00:00"),
]

# (id, account, position in its poll file, date)
INCOMING = [
    (13, "ochtend", 0, "2021-03-01 10:30:00"),
    (12, "ochtend", 1, "2021-03-01 10:00:00"),
    (11, "ochtend", 2, "2021-03-01 10:00:00"),
    (9, "ochtend", 3, "2021-03-01 08:00:00"),
    (19, "polder", 0, "2021-02-01 12:00:00"),
    (21, "polder", 1, "2021-03-01 12:00:00"),
    (30, "stad", 0, "2021-03-01 07:00:00"),
    (40, "wire", 0, "2021-03-01 07:00:00"),
]


def headline_row(i: int, account: str, date: str, headline: str = "kop") -> tuple:
    return (i, account, f"https://social.example/{account}/{i}", ts(date), headline, [], "null", 1, 2, 3, 4, [], [], [], [], [], [], [])


def outlets_df(spark):
    return spark.createDataFrame(OUTLETS, schemas.OUTLETS)


def stored_df(spark):
    return spark.createDataFrame([headline_row(i, a, d) for i, a, d in STORED], schemas.HEADLINES)


def post_json(i: int, account: str, date: str, text: str = "nieuws", likes: int = 1) -> str:
    return json.dumps(
        {
            "_type": "post",
            "url": f"https://social.example/{account}/{i}",
            "date": date.replace(" ", "T") + "+00:00",
            "renderedContent": text,
            "id": i,
            "tcooutlinks": [],
            "conversationId": i,
            "media": None,
            "replyCount": 0,
            "retweetCount": 0,
            "likeCount": likes,
            "quoteCount": 0,
        }
    )


def feed_df(spark, landed: str = "2021-03-01 13:00:00"):
    rows = [
        (f"landing/posts/account={a}/poll=20210301T1300/p.jsonl", pos, a, ts(landed), post_json(i, a, d))
        for i, a, pos, d in INCOMING
    ]
    return spark.createDataFrame(rows, schemas.FEED_LINES)
