"""Cursors and the choice of new posts, on the invented outlet, stored and incoming rows."""

from pyspark.sql import functions as F

from fixtures import feed_df, outlets_df, stored_df, ts
from tidings.operators import cursors as cur
from tidings.plans import reports
from tidings.sources.posts import read_posts


def ids(df):
    return sorted(r["id"] for r in df.select("id").collect())


def test_tracked_accounts(spark):
    assert sorted(r[0] for r in cur.tracked_accounts(outlets_df(spark)).collect()) == ["ochtend", "polder", "stad"]


def test_tracked_accounts_keep_null_importance(spark):
    o = outlets_df(spark).withColumn("importance", F.when(F.col("account") == "wire", None).otherwise(F.col("importance")))
    assert "wire" in [r[0] for r in cur.tracked_accounts(o).collect()]


def test_latest_per_account_and_cursors(spark):
    marks = {r["account"]: r["date"] for r in cur.latest_per_account(stored_df(spark)).collect()}
    assert marks == {"ghost": ts("2021-03-01 08:00:00").replace(tzinfo=None), "ochtend": ts("2021-03-01 10:00:00").replace(tzinfo=None),
                     "polder": ts("2021-02-28 23:30:00").replace(tzinfo=None)}
    c = {r["account"]: r["date"] for r in cur.account_cursors(stored_df(spark), outlets_df(spark)).collect()}
    assert set(c) == {"ghost", "ochtend", "polder", "stad"}
    assert c["stad"].year == 1900


def test_cursors_without_backfill(spark):
    c = cur.account_cursors(stored_df(spark), outlets_df(spark), backfill_new=False)
    assert sorted(r[0] for r in c.collect()) == ["ghost", "ochtend", "polder"]
    empty = stored_df(spark).limit(0)
    c = cur.account_cursors(empty, outlets_df(spark), backfill_new=False)
    assert sorted(r[0] for r in c.collect()) == ["ochtend", "polder", "stad"]


def test_posts_since_cursor(spark):
    posts = read_posts(feed_df(spark))
    c = cur.account_cursors(stored_df(spark), outlets_df(spark))
    assert ids(cur.posts_since_cursor(posts, c)) == [11, 12, 13, 21, 30]


def test_feed_take_while(spark):
    posts = read_posts(feed_df(spark))
    c = cur.account_cursors(stored_df(spark), outlets_df(spark))
    assert ids(cur.feed_take_while(posts, c)) == [11, 12, 13, 30]
    c_ref = cur.account_cursors(stored_df(spark), outlets_df(spark), backfill_new=False)
    assert ids(cur.feed_take_while(posts, c_ref)) == [11, 12, 13]


def test_drop_stored_after_cursor(spark):
    posts = read_posts(feed_df(spark))
    c = cur.account_cursors(stored_df(spark), outlets_df(spark))
    assert ids(cur.drop_stored_posts(cur.posts_since_cursor(posts, c), stored_df(spark))) == [12, 13, 21, 30]


def test_offsets_compare_as_instants(spark):
    # 10:30+00:00 is after 11:00+01:00 although it sorts before it as text.
    from fixtures import post_json
    from tidings import schemas

    line = post_json(5, "ochtend", "2021-03-01 10:30:00")
    feed = spark.createDataFrame([("f.jsonl", 0, "ochtend", ts("2021-03-01 12:00:00"), line)], schemas.FEED_LINES)
    cursors = spark.createDataFrame([("ochtend", ts("2021-03-01 10:00:00"))], "account string, date timestamp")
    cursors = cursors.withColumn("date", F.to_timestamp(F.lit("2021-03-01T11:00:00+01:00")))
    assert ids(cur.posts_since_cursor(read_posts(feed), cursors)) == [5]


def test_daily_country_counts_after_append(spark):
    from fixtures import INCOMING, headline_row

    appended = [headline_row(i, a, d) for i, a, _, d in INCOMING if i in (12, 13, 21, 30)]
    table = stored_df(spark).unionByName(spark.createDataFrame(appended, stored_df(spark).schema))
    utc = dict(reports.daily_country_counts(table, outlets_df(spark), "2021-03-01").collect())
    assert utc == {"belgium": 5, "netherlands": 1}
    brussels = dict(reports.daily_country_counts(table, outlets_df(spark), "2021-03-01", "Europe/Brussels").collect())
    assert brussels == {"belgium": 5, "netherlands": 2}


def test_day_bounds_follow_clock_changes(spark):
    # 2021-03-28 in Brussels lasts 23 hours.
    rows = [(1, "ochtend", ts("2021-03-27 23:00:00")), (2, "ochtend", ts("2021-03-28 21:59:59")), (3, "ochtend", ts("2021-03-28 22:00:00"))]
    df = spark.createDataFrame(rows, "id long, account string, date timestamp").withColumn("headline", F.lit(""))
    assert ids(reports.headlines_on_day(df, "2021-03-28", "Europe/Brussels")) == [1, 2]


def test_sessions_cross_midnight_and_keep_exact_gaps(spark):
    times = ["2021-03-01 23:50:00", "2021-03-02 00:10:00", "2021-03-02 00:40:00", "2021-03-02 01:11:00", "2021-03-02 01:11:00"]
    df = spark.createDataFrame([(i, "ochtend", ts(t)) for i, t in enumerate(times)], "id long, account string, date timestamp")
    got = sorted((r["session_start"].isoformat(sep=" "), r["session_end"].isoformat(sep=" "), r["n_headlines"]) for r in reports.posting_sessions(df).collect())
    assert got == [("2021-03-01 23:50:00", "2021-03-02 00:40:00", 3), ("2021-03-02 01:11:00", "2021-03-02 01:11:00", 2)]
