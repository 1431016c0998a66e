"""Named-entity annotation of cleaned headlines, and the seven lemma arrays of the fact table.

Two backends share one interface, ``text -> array<struct<label, lemma>>`` in text order:

* ``annotate_with_gazetteer``: the offline backend. Token n-grams of every text are matched
  against a dictionary of surface forms with a broadcast hash join; overlapping matches are
  resolved longest-first, earliest on ties. It runs entirely on built-in expressions. It does
  not reproduce a statistical model: it finds exactly the dictionary's surfaces.
* ``annotate_with_model``: runs a caller-supplied annotator (for example a Dutch spaCy
  pipeline) in ``mapInPandas``, loaded once per Python worker and fed Arrow batches.

``entities_by_label`` splits the entity array into the fact table's seven lemma columns.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidings import schemas
from tidings.functions.plan import computed_once

# Characters stripped from both ends of a token before matching.
TOKEN_EDGE = r"""^[.,:;!?"'()\[\]]+|[.,:;!?"'()\[\]]+$"""

# A dictionary larger than this many rows is not broadcast; the join then shuffles on surface.
BROADCAST_ROW_LIMIT = 2_000_000


def _empty_entities() -> Column:
    return F.array().cast(schemas.ENTITIES)


def tokens(text: Column) -> Column:
    """Maximal runs of non-white-space with the edge punctuation stripped."""
    raw = F.filter(F.split(F.coalesce(text, F.lit("")), r"(?U)\s+"), lambda t: t != "")
    return F.transform(raw, lambda t: F.regexp_replace(t, TOKEN_EDGE, ""))


def prepare_gazetteer(gazetteer: DataFrame) -> DataFrame:
    """Surfaces trimmed, exact repeats once, empty surfaces dropped; adds ``n_tokens``.

    ``n_tokens`` is the number of tokens a surface spans, which bounds the n-grams to try.
    """
    g = (
        gazetteer.select(F.trim(F.col("surface")).alias("surface"), "label", "lemma")
        .where((F.col("surface") != "") & F.col("label").isNotNull() & F.col("lemma").isNotNull())
        .distinct()
    )
    return g.withColumn("n_tokens", F.size(F.split("surface", " ")))


def _sized_broadcast(df: DataFrame, rows: int) -> DataFrame:
    return F.broadcast(df) if rows <= BROADCAST_ROW_LIMIT else df


def _gram_at(n: int) -> Callable[[Column], Column]:
    def gram(i: Column) -> Column:
        return F.struct(
            (i - 1).alias("start"), F.lit(n).alias("n"), F.array_join(F.slice("_tok", i, n), " ").alias("surface")
        )

    return gram


def _has_label(label: str) -> Callable[[Column], Column]:
    def test(e: Column) -> Column:
        return e["label"] == F.lit(label)

    return test


def _gazetteer_stats(gaz: DataFrame) -> tuple[int, int]:
    """Row count and longest surface in tokens of a prepared dictionary (one small action)."""
    stats = gaz.agg(F.count("*").alias("n"), F.max("n_tokens").alias("k")).collect()[0]
    return int(stats["n"]), int(stats["k"] or 0)


def entity_matches(docs: DataFrame, gazetteer: DataFrame, key_col: str, text_col: str) -> DataFrame:
    """``(key, entities)`` for every key whose text holds at least one dictionary surface.

    ``key_col`` must determine the text (an id of stored rows, or the text itself); repeated
    keys are fine. Plan: per row, every n-gram up to the longest surface is generated inside
    the row and exploded; a broadcast hash join keeps the n-grams that are surfaces, so only
    matches leave the row. Matches are regrouped by key (partial aggregation first) and
    resolved with a greedy pass written as a higher-order ``aggregate``.
    """
    gaz = prepare_gazetteer(gazetteer)
    n_surfaces, max_tokens = _gazetteer_stats(gaz)
    base = docs.select(F.col(key_col).alias("_key"), computed_once(tokens(F.col(text_col))).alias("_tok"))
    schema = T.StructType([T.StructField(key_col, docs.schema[key_col].dataType), T.StructField("entities", schemas.ENTITIES)])
    if max_tokens == 0:
        return docs.sparkSession.createDataFrame([], schema)

    # For n = 1..max_tokens and each start, the space-joined n-gram, with its start and length.
    no_grams = F.array().cast("array<struct<start:int,n:int,surface:string>>")
    grams = F.flatten(
        F.array(
            *[
                F.when(
                    F.size("_tok") >= n,
                    F.transform(F.sequence(F.lit(1), F.size("_tok") - (n - 1)), _gram_at(n)),
                ).otherwise(no_grams)
                for n in range(1, max_tokens + 1)
            ]
        )
    )
    candidates = (
        base.where(F.size("_tok") > 0)
        .select("_key", F.explode(F.filter(grams, lambda g: g["surface"] != "")).alias("g"))
        .select("_key", "g.start", "g.n", "g.surface")
    )
    # An n-gram of n tokens has n - 1 blanks, so equal text implies an equal token count.
    matched = candidates.join(_sized_broadcast(gaz.drop("n_tokens"), n_surfaces), ["surface"], "inner")
    per_key = matched.groupBy("_key").agg(
        F.array_distinct(F.collect_list(F.struct("start", "n", "label", "lemma"))).alias("m")
    )
    # The chosen spans are their own column, so the per-match lookup does not redo the choice.
    chosen = per_key.select("_key", "m", computed_once(_chosen_spans(F.col("m"))).alias("p"))
    return chosen.select(F.col("_key").alias(key_col), _entities_of(F.col("m"), F.col("p")).alias("entities"))


def with_entities(df: DataFrame, gazetteer: DataFrame, key_col: str = "id", text_col: str = "headline") -> DataFrame:
    """``df`` plus an ``entities`` column, ``[]`` for rows without a match; keeps every row.

    The matches are left-joined back on ``key_col``. When ``df`` is already hash-partitioned
    by that key (after a dedup by id, say), neither the regrouping nor the join shuffles again;
    adaptive execution splits a skewed key on the big side.
    """
    found = entity_matches(df, gazetteer, key_col, text_col)
    out = df.join(found, key_col, "left")
    return out.withColumn("entities", F.coalesce(F.col("entities"), _empty_entities()))


def annotate_with_gazetteer(docs: DataFrame, gazetteer: DataFrame, id_col: str = "id", text_col: str = "headline") -> DataFrame:
    """``(id, entities)`` for every input row, ``[]`` when none."""
    return with_entities(docs.select(id_col, text_col), gazetteer, id_col, text_col).select(id_col, "entities")


def _chosen_spans(matches: Column) -> Column:
    """Greedy choice among match spans: longest first, earliest start on ties, no overlap.

    Spans are ``(k, s)`` with k = -length, so an ascending sort puts the longest first.
    """
    spans = F.array_sort(
        F.array_distinct(F.transform(matches, lambda m: F.struct((-m["n"]).alias("k"), m["start"].alias("s")))),
    )
    empty_spans = F.array().cast("array<struct<k:int,s:int>>")

    def overlaps(a: Column, b: Column) -> Column:
        return (a["s"] < b["s"] - b["k"]) & (b["s"] < a["s"] - a["k"])

    return F.aggregate(
        spans,
        empty_spans,
        lambda acc, sp: F.when(F.exists(acc, lambda c: overlaps(c, sp)), acc).otherwise(F.concat(acc, F.array(sp))),
    )


def _entities_of(matches: Column, picked: Column) -> Column:
    """The entities of the chosen spans, ordered by start, then label and lemma."""
    kept = F.filter(matches, lambda m: F.exists(picked, lambda c: (c["s"] == m["start"]) & (c["k"] == -m["n"])))
    ordered = F.array_sort(
        F.transform(kept, lambda m: F.struct(m["start"].alias("s"), m["label"].alias("label"), m["lemma"].alias("lemma")))
    )
    return F.transform(ordered, lambda e: F.struct(e["label"].alias("label"), e["lemma"].alias("lemma")))


def entities_by_label(entities: Column) -> list[Column]:
    """The seven lemma arrays of the fact table, in table order, from an entity array.

    Order and repeats are kept, ``[]`` when none; labels outside the seven are dropped.
    """
    return [
        F.transform(F.filter(entities, _has_label(label)), lambda e: e["lemma"]).alias(name)
        for name, label in schemas.ENTITY_COLUMNS
    ]


def lemma_arrays(docs: DataFrame, gazetteer: DataFrame, id_col: str = "id", text_col: str = "headline") -> DataFrame:
    """``(id, seven lemma arrays)`` for every input row."""
    ann = annotate_with_gazetteer(docs, gazetteer, id_col, text_col)
    return ann.select(id_col, *entities_by_label(F.col("entities")))


# ---------------------------------------------------------------------------------------------
# Model backend

# Annotators of this Python worker, which serves many tasks, by the run they belong to.
_LOADED: dict[str, Callable] = {}


def _annotator(run_id: str, load_model: Callable[[], Callable]) -> Callable:
    if run_id not in _LOADED:
        _LOADED.clear()
        _LOADED[run_id] = load_model()
    return _LOADED[run_id]


def annotate_with_model(
    docs: DataFrame,
    load_model: Callable[[], Callable[[str], Iterable[tuple[str, str]]]],
    id_col: str = "id",
    text_col: str = "headline",
) -> DataFrame:
    """Annotate ``(id, text)`` rows with a supplied statistical model, at cluster scale.

    ``load_model()`` runs once per Python worker process and returns ``annotate(text)``, which
    yields ``(label, lemma)`` pairs in text order. For a spaCy pipeline that is
    ``lambda: (lambda t: [(e.label_, e.lemma_) for e in nlp(t).ents])`` with ``nlp`` loaded
    inside ``load_model``. Work is split by Spark partitions and fed to the model in Arrow
    batches; nothing is collected.
    """
    schema = T.StructType([T.StructField(id_col, T.LongType()), T.StructField("entities", schemas.ENTITIES)])
    run_id = uuid.uuid4().hex

    def run(batches):
        import pandas as pd

        annotate = _annotator(run_id, load_model)
        for pdf in batches:
            ents = [
                [{"label": lab, "lemma": lem} for lab, lem in annotate(t if t is not None else "")]
                for t in pdf["_text"]
            ]
            yield pd.DataFrame({id_col: pdf["_id"], "entities": ents})

    return docs.select(F.col(id_col).cast("bigint").alias("_id"), F.col(text_col).alias("_text")).mapInPandas(
        run, schema
    )
