"""Reports over the seven entity-lemma arrays of the stored headlines.

Every array element is one mention. ``mentions`` turns the arrays into one row per mention with
a single ``explode`` (no union of seven scans); the reports aggregate those rows with partial
aggregation before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidings import schemas
from tidings.functions.plan import broadcast_if_small
from tidings.functions.timefn import utc_day
from tidings.operators.quality import distinct_outlets
from tidings.plans.reports import join_outlets


def _tagged(name: str) -> Column:
    return F.transform(
        F.coalesce(F.col(name), F.array().cast("array<string>")),
        lambda x: F.struct(F.lit(name).alias("label"), x.alias("lemma")),
    )


def mentions(headlines: DataFrame, keep: list[str]) -> DataFrame:
    """One row per array element: ``keep`` columns plus ``label`` (the column name) and ``lemma``."""
    all_mentions = F.concat(*[_tagged(c) for c in schemas.ENTITY_NAMES])
    return headlines.select(*keep, F.explode(all_mentions).alias("_m")).select(*keep, "_m.label", "_m.lemma")


def entity_timeline(headlines: DataFrame, outlets: DataFrame) -> DataFrame:
    """Mentions per (UTC day, country, label, lemma), and how many headlines mention it.

    Repeats are counted inside the headline's row, so one aggregate gives both numbers. An account
    with several outlet rows in a country counts its mentions once per row, its headlines once.
    """
    countries = distinct_outlets(outlets).groupBy("account", "country").agg(F.count(F.lit(1)).alias("_rows"))

    def counted(name: str) -> Column:
        lemmas = F.coalesce(F.col(name), F.array().cast("array<string>"))
        return F.transform(F.array_distinct(lemmas), lambda x: F.struct(
            F.lit(name).alias("label"), x.alias("lemma"), F.size(F.filter(lemmas, lambda y: y.eqNullSafe(x))).alias("n")))

    found = headlines.select("account", utc_day(F.col("date")).alias("day"), F.explode(F.concat(*[counted(c) for c in schemas.ENTITY_NAMES])).alias("_m"))
    return found.join(broadcast_if_small(countries), "account").groupBy("day", "country", "_m.label", "_m.lemma").agg(
        F.sum(F.col("_m.n") * F.col("_rows")).alias("n_mentions"), F.count(F.lit(1)).alias("n_headlines")
    )


def top_entities_daily(headlines: DataFrame, outlets: DataFrame, k: int = 10) -> DataFrame:
    t = entity_timeline(headlines, outlets)
    order = Window.partitionBy("day", "country", "label").orderBy(F.desc("n_mentions"), F.asc("lemma"))
    ranked = t.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("day", "country", "label", "rank", "lemma", "n_mentions")


def trending_entities(headlines: DataFrame, min_mentions: int = 5, jump: float = 3.0) -> DataFrame:
    """Lemmas whose mentions on a day reach ``jump`` times their mean over the seven days before.

    The window runs over one row per (lemma, day), so its size is bounded by the number of
    days, however often a lemma is mentioned.
    """
    m = mentions(headlines.select("date", *schemas.ENTITY_NAMES), ["date"])
    daily = m.groupBy("lemma", utc_day(F.col("date")).alias("day")).agg(F.count(F.lit(1)).alias("n_day"))
    daynum = F.datediff(F.col("day"), F.lit("1970-01-01"))
    prior = Window.partitionBy("lemma").orderBy(daynum).rangeBetween(-7, -1)
    with_base = daily.withColumn("baseline", F.coalesce(F.sum("n_day").over(prior), F.lit(0)) / F.lit(7.0))
    hits = with_base.where((F.col("n_day") >= min_mentions) & (F.col("n_day") >= F.lit(jump) * F.col("baseline")))
    ratio = F.when(F.col("baseline") > 0, F.col("n_day") / F.col("baseline"))
    return hits.select("day", "lemma", "n_day", F.col("baseline").cast("double"), ratio.alias("ratio"))


def entity_cooccurrence(headlines: DataFrame, min_headlines: int = 2) -> DataFrame:
    """Headlines holding both of two distinct lemmas, for pairs seen in ``min_headlines`` or more."""
    pairs = _lemma_pairs(headlines, [])
    return pairs.groupBy("lemma_a", "lemma_b").agg(F.count(F.lit(1)).alias("n_headlines")).where(F.col("n_headlines") >= min_headlines)


def entity_cooccurrence_by_day(headlines: DataFrame, outlets: DataFrame) -> DataFrame:
    """Headlines holding both of two distinct lemmas, per UTC day and outlet country."""
    countries = broadcast_if_small(outlets.select("account", "country").distinct())
    pairs = _lemma_pairs(headlines, ["account", "date"]).join(countries, "account")
    return pairs.groupBy(utc_day(F.col("date")).alias("day"), "country", "lemma_a", "lemma_b").agg(F.count(F.lit(1)).alias("n_headlines"))


def _lemma_pairs(headlines: DataFrame, keep: list[str]) -> DataFrame:
    """Every pair of distinct lemmas of each headline, with the ``keep`` columns.

    Pairs are formed inside each headline from its own distinct lemma set (bounded by the text).
    """
    all_lemmas = F.array_sort(F.array_distinct(F.array_compact(F.flatten(F.array(*[
        F.coalesce(F.col(c), F.array().cast("array<string>")) for c in schemas.ENTITY_NAMES
    ])))))
    sets = headlines.select(*keep, all_lemmas.alias("_l")).where(F.size("_l") >= 2)
    pairs = F.flatten(
        F.transform(
            "_l",
            lambda a, i: F.transform(
                F.slice("_l", i + 2, F.greatest(F.size("_l") - i - 1, F.lit(1))),
                lambda b: F.struct(a.alias("lemma_a"), b.alias("lemma_b")),
            ),
        )
    )
    # The last element has no later partner; slice then returns nothing beyond the end.
    return sets.select(*keep, F.explode(pairs).alias("p")).select(*keep, "p.lemma_a", "p.lemma_b").where(F.col("lemma_a") < F.col("lemma_b"))


def outlet_similarity(headlines: DataFrame) -> DataFrame:
    """``(account_a, account_b, n_shared, similarity)``: cosine of two accounts' lemma counts.

    Mentions shrink to one count per account and lemma before anything is paired, so the work
    follows the numbers of accounts and lemmas, not of headlines.
    """
    counts = mentions(headlines, ["account"]).where(F.col("lemma").isNotNull()).groupBy("account", "lemma").agg(F.count(F.lit(1)).cast("double").alias("n"))
    squares = counts.groupBy("account").agg(F.sum(F.col("n") * F.col("n")).alias("sq"))
    a, b = (counts.select(F.col("account").alias(f"account_{s}"), "lemma", F.col("n").alias(f"n_{s}")) for s in "ab")
    shared = a.join(b, "lemma").where(F.col("account_a") < F.col("account_b")).groupBy("account_a", "account_b").agg(
        F.count(F.lit(1)).alias("n_shared"), F.sum(F.col("n_a") * F.col("n_b")).alias("dot")
    )
    for s in "ab":
        shared = shared.join(squares.select(F.col("account").alias(f"account_{s}"), F.col("sq").alias(f"sq_{s}")), f"account_{s}")
    cosine = F.least(F.lit(1.0), F.col("dot") / F.sqrt(F.col("sq_a") * F.col("sq_b")))
    return shared.select("account_a", "account_b", "n_shared", cosine.alias("similarity"))


def entity_first_mention(headlines: DataFrame) -> DataFrame:
    """Per (label, lemma): the first headline mentioning it (earliest date, then smallest id)."""
    m = mentions(headlines.select("id", "account", "date", *schemas.ENTITY_NAMES), ["id", "account", "date"])
    firsts = m.groupBy("label", "lemma").agg(F.min(F.struct("date", "id", "account")).alias("_f"))
    reach = m.select("label", "lemma", "account").distinct().groupBy("label", "lemma").agg(
        F.count(F.lit(1)).alias("n_accounts")
    )
    return firsts.join(reach, ["label", "lemma"]).select(
        "label",
        "lemma",
        F.col("_f.date").alias("first_date"),
        F.col("_f.account").alias("first_account"),
        F.col("_f.id").alias("first_id"),
        "n_accounts",
    )


def cross_country_entities(headlines: DataFrame, outlets: DataFrame) -> DataFrame:
    """Lemmas covered on one UTC day by outlets of two or more countries."""
    base = join_outlets(headlines.select("account", "date", *schemas.ENTITY_NAMES), outlets)
    m = mentions(base.withColumn("day", utc_day(F.col("date"))), ["day", "country"])
    per_country = m.groupBy("day", "lemma", "country").agg(F.count(F.lit(1)).alias("_n"))
    out = per_country.groupBy("day", "lemma").agg(
        F.count(F.lit(1)).alias("n_countries"),
        F.array_sort(F.collect_list("country")).alias("countries"),
        F.sum("_n").cast("long").alias("n_mentions"),
    )
    return out.where(F.col("n_countries") >= 2)


def approx_distinct_entities(headlines: DataFrame, outlets: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct lemmas per (UTC day, country) with HyperLogLog++ (mergeable sketches)."""
    base = join_outlets(headlines.select("account", "date", *schemas.ENTITY_NAMES), outlets)
    m = mentions(base.withColumn("day", utc_day(F.col("date"))), ["day", "country"])
    return m.groupBy("day", "country").agg(F.approx_count_distinct("lemma", rsd).alias("n_distinct"))


def approx_top_entities(
    headlines: DataFrame, share: float = 0.01, tracked: int = 100_000, report_at: float = 0.75
) -> DataFrame:
    """Heavy hitters: lemmas holding at least ``share`` of all mentions, in one pass.

    One global aggregate computes the mention count and a frequent-items sketch together; the
    sketches are merged from per-task partials and stay bounded by ``tracked``. With that many
    tracked items the count error is a few hundredths of a percent of all mentions, so
    reporting lemmas estimated at ``report_at * share`` or more finds every true heavy hitter
    and none below half the share.
    """
    k = int(1 / (share * report_at)) + 1
    m = mentions(headlines.select(*schemas.ENTITY_NAMES), [])
    sk = m.agg(F.count(F.lit(1)).alias("n"), F.expr(f"approx_top_k(lemma, {k}, {tracked})").alias("top"))
    items = sk.select("n", F.explode("top").alias("t")).select("n", F.col("t.item").alias("lemma"), F.col("t.count").alias("n_mentions"))
    return items.where(F.col("n_mentions") >= F.lit(share * report_at) * F.col("n")).select("lemma", "n_mentions")
