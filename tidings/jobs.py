"""Entry points: one function per job, each taking ``(spark, root)``.

``root`` is a folder holding the stored tables as ``<root>/<name>.parquet``: ``feed_lines``
(landed post lines), ``headlines`` (the fact table), ``outlets`` (the dimension) and
``gazetteer`` (the entity dictionary). Jobs that write create a fresh folder below the
session's ``spark.checkpoint.dir`` and return what they wrote, read back.

Every function returns a lazy DataFrame with the job's documented columns; nothing is
collected except a few scalars (a default day, a dictionary size).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings import schemas
from tidings.operators import cursors as cur
from tidings.operators import entities as ent
from tidings.operators import quality
from tidings.operators.cleaning import clean_posts as _clean_posts
from tidings.operators import breadth, bursts, history, revisions, search, spelling
from tidings.operators.similarity import daily_front_page as _daily_front_page
from tidings.operators.similarity import outlet_scoops as _outlet_scoops
from tidings.operators.similarity import similar_pairs, stories
from tidings.operators.topics import headline_topics as _headline_topics
from tidings.operators.writes import FactTable
from tidings.plans import entity_reports as er
from tidings.plans import feed_reports as fr
from tidings.plans import ingest as ing
from tidings.plans import reports as rp
from tidings.plans import tables as tb
from tidings.session import fresh_dir, stored
from tidings.sources import posts as src
from tidings.sources import tables as t
from tidings.functions.text import clean_text as _clean_text


def prepare(spark: SparkSession) -> SparkSession:
    """Session settings the jobs rely on: UTC time zone, adaptive execution, Parquet micros."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
    return spark


def _tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    prepare(spark)
    # Parsing JSON lines is worth spreading a small file over all cores; other reads are not.
    return [t.spread(t.read_table(spark, root, n)) if n == "feed_lines" else t.read_table(spark, root, n) for n in names]


def _posts(spark: SparkSession, root: str) -> DataFrame:
    (feed,) = _tables(spark, root, "feed_lines")
    return src.read_posts(feed)


# --------------------------------------------------------------------------------------------
# Reading landed posts


def read_posts(spark: SparkSession, root: str) -> DataFrame:
    """Typed posts from every landed line; unreadable lines are left out (see quarantine)."""
    return _posts(spark, root)


def quarantine_bad_posts(spark: SparkSession, root: str) -> DataFrame:
    (feed,) = _tables(spark, root, "feed_lines")
    return src.quarantine_bad_posts(feed)


def clean_text(spark: SparkSession, root: str) -> DataFrame:
    return _posts(spark, root).select("file_path", "line_no", "id", _clean_text(F.col("text")).alias("headline"))


def clean_posts(spark: SparkSession, root: str) -> DataFrame:
    (gaz,) = _tables(spark, root, "gazetteer")
    return _clean_posts(_posts(spark, root), gaz, work_dir=fresh_dir(spark, "cleaned"))


def annotate_entities(spark: SparkSession, root: str) -> DataFrame:
    h, gaz = _tables(spark, root, "headlines", "gazetteer")
    return ent.annotate_with_gazetteer(h.select("id", "headline"), gaz)


def annotate_entities_model(spark: SparkSession, root: str) -> DataFrame:
    """Entities of every stored headline; the dictionary stands in where no statistical model is installed.

    With a model at hand, ``entities.annotate_with_model`` takes its place.
    """
    h, gaz = _tables(spark, root, "headlines", "gazetteer")
    return ent.annotate_with_gazetteer(h.select("id", "headline"), gaz)


def reannotate_headlines(spark: SparkSession, root: str) -> DataFrame:
    h, gaz = _tables(spark, root, "headlines", "gazetteer")
    return ent.lemma_arrays(h.select("id", "headline"), gaz)


# --------------------------------------------------------------------------------------------
# Cursors and increments


def latest_per_account(spark: SparkSession, root: str) -> DataFrame:
    (h,) = _tables(spark, root, "headlines")
    return cur.latest_per_account(h)


def tracked_accounts(spark: SparkSession, root: str) -> DataFrame:
    (o,) = _tables(spark, root, "outlets")
    return cur.tracked_accounts(o)


def account_cursors(spark: SparkSession, root: str) -> DataFrame:
    h, o = _tables(spark, root, "headlines", "outlets")
    return cur.account_cursors(h, o)


def posts_since_cursor(spark: SparkSession, root: str) -> DataFrame:
    h, o = _tables(spark, root, "headlines", "outlets")
    kept = cur.posts_since_cursor(_posts(spark, root), cur.account_cursors(h, o))
    return kept.select("id", "account", "date", "file_path", "line_no")


def feed_take_while(spark: SparkSession, root: str) -> DataFrame:
    h, o = _tables(spark, root, "headlines", "outlets")
    kept = cur.feed_take_while(_posts(spark, root), cur.account_cursors(h, o))
    return kept.select("id", "account", "date", "file_path", "line_no")


def drop_stored_posts(spark: SparkSession, root: str) -> DataFrame:
    (h,) = _tables(spark, root, "headlines")
    kept = cur.drop_stored_posts(_posts(spark, root), h)
    return kept.select("id", "account", "date", "file_path", "line_no", "like_count")


def _cycle(spark: SparkSession, root: str) -> ing.CycleResult:
    feed, o, gaz = _tables(spark, root, "feed_lines", "outlets", "gazetteer")
    base = fresh_dir(spark, "ingest")
    table = FactTable(spark, f"{base}/headlines", seeds=[t.table_path(root, "headlines")])
    return ing.run_cycle(table, feed, o, gaz, rejects_dir=f"{base}/rejects")


def incremental_ingest(spark: SparkSession, root: str) -> DataFrame:
    """One ingest cycle into a copy-on-append table seeded by the stored headlines."""
    return _cycle(spark, root).appended


def ingest_counts(spark: SparkSession, root: str) -> DataFrame:
    return _cycle(spark, root).counts


def backfill_missed_posts(spark: SparkSession, root: str) -> DataFrame:
    """Append the landed posts that every ingest cycle skips because their account's cursor has passed them."""
    feed, o, gaz = _tables(spark, root, "feed_lines", "outlets", "gazetteer")
    table = FactTable(spark, fresh_dir(spark, "backfill") + "/headlines", seeds=[t.table_path(root, "headlines")])
    return ing.backfill(table, src.read_posts(feed), o, gaz)


def check_constraints(spark: SparkSession, root: str) -> DataFrame:
    """Violations of a batch made from every readable line (counters read as 64-bit)."""
    feed, h, gaz = _tables(spark, root, "feed_lines", "headlines", "gazetteer")
    lines = src.classify_lines(feed, wide_counters=True)
    staged = fresh_dir(spark, "checked-batch")
    _clean_posts(lines.where(F.col("reason").isNull()), gaz, work_dir=fresh_dir(spark, "cleaned")).write.parquet(staged)
    return quality.check_constraints(spark.read.parquet(staged), h)


def append_rows(spark: SparkSession, root: str) -> DataFrame:
    """Append the cycle's batch twice to a table seeded by the stored rows: the replay adds nothing."""
    feed, h, o, gaz = _tables(spark, root, "feed_lines", "headlines", "outlets", "gazetteer")
    table = FactTable(spark, fresh_dir(spark, "append") + "/headlines", seeds=[t.table_path(root, "headlines")])
    batch = ing.ingest_batch(src.read_posts(feed), h, o, gaz)
    staged_root = fresh_dir(spark, "batch")
    batch.write.parquet(staged_root)
    fixed = spark.read.schema(schemas.HEADLINES).parquet(staged_root)
    ing.append_batch(table, fixed)
    ing.append_batch(table, fixed)
    return table.read()


# --------------------------------------------------------------------------------------------
# The outlet dimension and table maintenance


def load_outlets(spark: SparkSession, root: str) -> DataFrame:
    (o,) = _tables(spark, root, "outlets")
    base = fresh_dir(spark, "outlets")
    return tb.load_outlets(o, f"{base}/outlets", f"{base}/outlets_rejects")


def setup_tables(spark: SparkSession, root: str) -> DataFrame:
    (o,) = _tables(spark, root, "outlets")
    return tb.setup_tables(spark, o, fresh_dir(spark, "setup"))


def export_headlines_text(spark: SparkSession, root: str) -> DataFrame:
    (h,) = _tables(spark, root, "headlines")
    return tb.export_headlines_text(h, fresh_dir(spark, "export"))


def rewrite_headlines_by_day(spark: SparkSession, root: str) -> DataFrame:
    (h,) = _tables(spark, root, "headlines")
    out = tb.rewrite_by_day(h, fresh_dir(spark, "byday"))
    return out.select("id", "day", "account", "date", "headline", "likes")


def refresh_counters(spark: SparkSession, root: str) -> DataFrame:
    """Stored headlines with the newest counters that their posts have landed with."""
    (h,) = _tables(spark, root, "headlines")
    latest = fr.latest_engagement(_posts(spark, root))
    return tb.refresh_counters(h, latest, fresh_dir(spark, "refreshed"))


def gazetteer_conflicts(spark: SparkSession, root: str) -> DataFrame:
    (g,) = _tables(spark, root, "gazetteer")
    return quality.gazetteer_conflicts(g)


def unknown_accounts(spark: SparkSession, root: str) -> DataFrame:
    h, feed, o = _tables(spark, root, "headlines", "feed_lines", "outlets")
    return quality.unknown_accounts(h, feed, o)


# --------------------------------------------------------------------------------------------
# Reports over stored headlines


def headlines_on_day(spark: SparkSession, root: str, day: str | None = None, tz: str = "UTC") -> DataFrame:
    (h,) = _tables(spark, root, "headlines")
    return rp.headlines_on_day(h, day or rp.latest_day(h), tz)


def join_outlets(spark: SparkSession, root: str) -> DataFrame:
    h, o = _tables(spark, root, "headlines", "outlets")
    j = rp.join_outlets(h.select("id", "account", "date"), o)
    return j.select("id", "account", "date", "outlet", "category", "importance", "country")


def daily_country_counts(spark: SparkSession, root: str, day: str | None = None, tz: str = "UTC") -> DataFrame:
    """Headlines per country on ``day`` (default: the newest publication day in the table)."""
    h, o = _tables(spark, root, "headlines", "outlets")
    return rp.daily_country_counts(h, o, day or rp.latest_day(h), tz)


def daily_counts_by_outlet(spark: SparkSession, root: str) -> DataFrame:
    h, o = _tables(spark, root, "headlines", "outlets")
    return rp.daily_counts_by_outlet(h, o)


def country_category_cube(spark: SparkSession, root: str) -> DataFrame:
    h, o = _tables(spark, root, "headlines", "outlets")
    return rp.country_category_cube(h, o)


def rolling_country_counts(spark: SparkSession, root: str) -> DataFrame:
    h, o = _tables(spark, root, "headlines", "outlets")
    return rp.rolling_country_counts(h, o)


def hourly_posting_profile(spark: SparkSession, root: str, tz: str = "Europe/Amsterdam") -> DataFrame:
    (h,) = _tables(spark, root, "headlines")
    return rp.hourly_posting_profile(h, tz)


def share_of_voice(spark: SparkSession, root: str) -> DataFrame:
    h, o = _tables(spark, root, "headlines", "outlets")
    return rp.share_of_voice(h, o).select("day", "country", "account", "n_headlines", "share")


def outlet_weekly_rank(spark: SparkSession, root: str) -> DataFrame:
    h, o = _tables(spark, root, "headlines", "outlets")
    return rp.outlet_weekly_rank(h, o).select("week", "country", "account", "n_headlines", "rank")


def headline_length_stats(spark: SparkSession, root: str) -> DataFrame:
    (h,) = _tables(spark, root, "headlines")
    return rp.headline_length_stats(h)


def headline_search(spark: SparkSession, root: str, term: str = "partij") -> DataFrame:
    h, o = _tables(spark, root, "headlines", "outlets")
    return rp.headline_search(h, o, term)


def media_type_counts(spark: SparkSession, root: str) -> DataFrame:
    (h,) = _tables(spark, root, "headlines")
    return rp.media_type_counts(h)


def engagement_by_outlet(spark: SparkSession, root: str) -> DataFrame:
    h, o = _tables(spark, root, "headlines", "outlets")
    return rp.engagement_by_outlet(h, o)


def top_posts_daily(spark: SparkSession, root: str) -> DataFrame:
    h, o = _tables(spark, root, "headlines", "outlets")
    return rp.top_posts_daily(h, o)


def sort_by_account_recency(spark: SparkSession, root: str) -> DataFrame:
    (h,) = _tables(spark, root, "headlines")
    return rp.sort_by_account_recency(h)


def posting_sessions(spark: SparkSession, root: str) -> DataFrame:
    (h,) = _tables(spark, root, "headlines")
    return rp.posting_sessions(h).select("account", "session_start", "session_end", "n_headlines")


def engagement_percentiles(spark: SparkSession, root: str) -> DataFrame:
    (h,) = _tables(spark, root, "headlines")
    return rp.engagement_percentiles(h)


def sample_headlines_by_country(spark: SparkSession, root: str, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    h, o = _tables(spark, root, "headlines", "outlets")
    return rp.sample_headlines_by_country(h, o, fraction, seed)


# --------------------------------------------------------------------------------------------
# Entity reports


def entity_timeline(spark: SparkSession, root: str) -> DataFrame:
    h, o = _tables(spark, root, "headlines", "outlets")
    return er.entity_timeline(h, o)


def top_entities_daily(spark: SparkSession, root: str) -> DataFrame:
    h, o = _tables(spark, root, "headlines", "outlets")
    return er.top_entities_daily(h, o)


def trending_entities(spark: SparkSession, root: str) -> DataFrame:
    (h,) = _tables(spark, root, "headlines")
    return er.trending_entities(h)


def entity_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    (h,) = _tables(spark, root, "headlines")
    return er.entity_cooccurrence(h)


def entity_cooccurrence_by_day(spark: SparkSession, root: str) -> DataFrame:
    h, o = _tables(spark, root, "headlines", "outlets")
    return er.entity_cooccurrence_by_day(h, o)


def outlet_similarity(spark: SparkSession, root: str) -> DataFrame:
    (h,) = _tables(spark, root, "headlines")
    return er.outlet_similarity(h)


def headline_topics(spark: SparkSession, root: str) -> DataFrame:
    """The main topic of every stored headline, with the words that describe it."""
    (h,) = _tables(spark, root, "headlines")
    return _headline_topics(h)


def entity_first_mention(spark: SparkSession, root: str) -> DataFrame:
    (h,) = _tables(spark, root, "headlines")
    return er.entity_first_mention(h)


def cross_country_entities(spark: SparkSession, root: str) -> DataFrame:
    h, o = _tables(spark, root, "headlines", "outlets")
    return er.cross_country_entities(h, o).select("day", "lemma", "n_countries", "countries", "n_mentions")


def approx_distinct_entities(spark: SparkSession, root: str) -> DataFrame:
    h, o = _tables(spark, root, "headlines", "outlets")
    return er.approx_distinct_entities(h, o)


def approx_top_entities(spark: SparkSession, root: str) -> DataFrame:
    (h,) = _tables(spark, root, "headlines")
    return er.approx_top_entities(h)


# --------------------------------------------------------------------------------------------
# Similar headlines


def near_duplicate_headlines(spark: SparkSession, root: str) -> DataFrame:
    (h,) = _tables(spark, root, "headlines")
    return similar_pairs(h, threshold=0.7, max_day_gap=0)


def story_clusters(spark: SparkSession, root: str) -> DataFrame:
    (h,) = _tables(spark, root, "headlines")
    return stories(h, threshold=0.7, max_day_gap=1)


def outlet_scoops(spark: SparkSession, root: str) -> DataFrame:
    """Which accounts break stories and which follow, over the stories of ``story_clusters``."""
    (h,) = _tables(spark, root, "headlines")
    return _outlet_scoops(h, stories(h, threshold=0.7, max_day_gap=1))


# --------------------------------------------------------------------------------------------
# Both pollers' headlines together


def _merged(spark: SparkSession, root: str) -> DataFrame:
    return tb.merged_headlines(*_tables(spark, root, "headlines", "archive_headlines"))


def merge_archive(spark: SparkSession, root: str) -> DataFrame:
    """The fact table with a second poller's archive merged into it."""
    h, archive = _tables(spark, root, "headlines", "archive_headlines")
    return tb.merge_archive(h, archive, fresh_dir(spark, "merged"))


def daily_front_page(spark: SparkSession, root: str) -> DataFrame:
    """Every day's ten stories that most accounts carry."""
    # Stories are found in several steps, which would each merge the tables anew.
    h = stored(_merged(spark, root).select("id", "account", "date", "headline"), "merged-headlines")
    return _daily_front_page(h, stories(h, threshold=0.7, max_day_gap=1))


def entity_bursts(spark: SparkSession, root: str) -> DataFrame:
    return bursts.entity_bursts(_merged(spark, root))


def fuzzy_entities(spark: SparkSession, root: str) -> DataFrame:
    (gaz,) = _tables(spark, root, "gazetteer")
    return spelling.misspelt_names(_merged(spark, root), gaz)


def headline_revisions(spark: SparkSession, root: str) -> DataFrame:
    return revisions.headline_revisions(_merged(spark, root))


# --------------------------------------------------------------------------------------------
# Values as of a point in time, takedowns, search, breadth


def engagement_at_age(spark: SparkSession, root: str) -> DataFrame:
    """Likes of every stored post one, six and 24 hours after its publication."""
    return history.engagement_at_age(*_tables(spark, root, "headlines", "counter_readings"))


def headlines_by_outlet_version(spark: SparkSession, root: str) -> DataFrame:
    return history.headlines_by_outlet_version(*_tables(spark, root, "headlines", "outlet_history"))


def apply_takedowns(spark: SparkSession, root: str) -> DataFrame:
    """Stored headlines after posts deleted at the source have left them and the landing zone."""
    h, feed, notices = _tables(spark, root, "headlines", "feed_lines", "takedowns")
    base = fresh_dir(spark, "takedowns")
    kept, _ = tb.apply_takedowns(h, feed, notices, f"{base}/headlines", f"{base}/feed_lines")
    return kept


def ranked_headline_search(spark: SparkSession, root: str) -> DataFrame:
    """The ten most relevant stored headlines of every saved search."""
    h, searches = _tables(spark, root, "headlines", "searches")
    index = fresh_dir(spark, "word-index")
    search.build_index(h, index)
    return search.ranked_search(spark, index, searches)


def rolling_distinct_entities(spark: SparkSession, root: str, days: int = 28) -> DataFrame:
    """Distinct lemmas per country over the ``days`` days up to each day."""
    h, o = _tables(spark, root, "headlines", "outlets")
    summaries = fresh_dir(spark, "lemma-summaries")
    breadth.add_summaries(rp.join_outlets(h, o), summaries)
    return breadth.distinct_in_range(spark.read.schema("country string, lemmas binary, day date").parquet(summaries), days)


# --------------------------------------------------------------------------------------------
# Landing-zone reports


def hashtag_counts(spark: SparkSession, root: str) -> DataFrame:
    return fr.hashtag_counts(_posts(spark, root))


def mention_graph(spark: SparkSession, root: str) -> DataFrame:
    return fr.mention_graph(_posts(spark, root))


def mention_pagerank(spark: SparkSession, root: str) -> DataFrame:
    return fr.mention_pagerank(_posts(spark, root))


def mention_core(spark: SparkSession, root: str) -> DataFrame:
    return fr.mention_core(_posts(spark, root))


def repost_share(spark: SparkSession, root: str) -> DataFrame:
    return fr.repost_share(_posts(spark, root))


def latest_engagement(spark: SparkSession, root: str) -> DataFrame:
    return fr.latest_engagement(_posts(spark, root))


def engagement_growth(spark: SparkSession, root: str) -> DataFrame:
    (h,) = _tables(spark, root, "headlines")
    return fr.engagement_growth(_posts(spark, root), h)


def conversation_sizes(spark: SparkSession, root: str) -> DataFrame:
    return fr.conversation_sizes(_posts(spark, root))


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return fr.late_arrivals(_posts(spark, root))


def feed_staleness(spark: SparkSession, root: str) -> DataFrame:
    feed, o = _tables(spark, root, "feed_lines", "outlets")
    return fr.feed_staleness(feed, src.read_posts(feed), o)


def poll_yield(spark: SparkSession, root: str) -> DataFrame:
    feed, h = _tables(spark, root, "feed_lines", "headlines")
    return fr.poll_yield(src.classify_lines(feed), h)


def feed_quality_report(spark: SparkSession, root: str) -> DataFrame:
    (feed,) = _tables(spark, root, "feed_lines")
    return quality.feed_quality_report(src.classify_lines(feed))


def duplicate_landings(spark: SparkSession, root: str) -> DataFrame:
    (feed,) = _tables(spark, root, "feed_lines")
    return quality.duplicate_landings(feed, src.read_posts(feed))


def link_domains(spark: SparkSession, root: str) -> DataFrame:
    (h,) = _tables(spark, root, "headlines")
    return fr.link_domains(_posts(spark, root), h)


# --------------------------------------------------------------------------------------------
# Streams


def stream_daily_counts(spark: SparkSession, root: str, tz: str = "UTC") -> DataFrame:
    """Per-day, per-country counts kept by a stream over the headline files below ``root``."""
    from tidings.streaming import counts as sc

    (o,) = _tables(spark, root, "outlets")
    base = fresh_dir(spark, "daily-stream")
    stream = sc.headline_stream(spark, t.table_path(root, "headlines"))
    q = sc.start_daily_counts(stream, o, f"{base}/out", f"{base}/checkpoint", tz)
    q.awaitTermination()
    out = sc.read_latest(spark, f"{base}/out", ["day", "country"], "day date, country string, n_headlines bigint")
    return out.select("day", "country", "n_headlines")
