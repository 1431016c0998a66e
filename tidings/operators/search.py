"""Ranked search over stored headlines through a stored word index.

The index has one row per word and headline with the word's positions. It is laid out in buckets of
words, sorted by word, so a search reads the buckets of its words alone, however large the table is.

Searches are answered on parts of the headlines side by side. Each part names its best headlines for a
search, so what is ranked at the end depends on the number of searches, not on how common their words are.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidings.functions.plan import broadcast_if_small, computed_once
from tidings.session import stored

WORD = r"[\p{L}\p{Nd}]+"
POSTINGS = "word string, id long, positions array<int>, n_words int, bucket int"
# Headlines and searches that one task holds at a time.
PART_TEXTS, PART_SEARCHES = 200_000, 100_000
# Scores closer than this may be equal once rounded.
NEARLY = 2e-6


def words(text: Column) -> Column:
    """Lower-cased runs of letters and digits, in text order; none for null."""
    return F.transform(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(0)), F.lower)


def _bucket(word: Column, buckets: int) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(buckets)).cast("int").alias("bucket")


def build_index(headlines: DataFrame, path: str, buckets: int = 64) -> None:
    """Write the index of ``headlines`` (``id, headline``) to a new folder ``path``."""
    texts = headlines.select("id", computed_once(words(F.col("headline"))).alias("w")).where(F.size("w") > 0)
    # Positions are gathered inside the row, so no aggregate over words is needed.
    places = F.transform(F.array_distinct("w"), lambda x: F.struct(x.alias("word"), F.filter(F.sequence(F.lit(0), F.size("w") - 1), lambda i: F.get("w", i) == x).alias("positions")))
    postings = texts.select("id", F.size("w").alias("n_words"), F.explode(places).alias("p")).select("p.word", "id", "p.positions", "n_words", _bucket(F.col("p.word"), buckets))
    postings.hint("rebalance", "bucket").sortWithinPartitions("bucket", "word", "id").write.partitionBy("bucket").parquet(f"{path}/postings")
    sizes = texts.agg(F.count(F.lit(1)).alias("n_texts"), F.avg(F.size("w")).alias("mean_words"), F.lit(buckets).alias("buckets"))
    sizes.write.parquet(f"{path}/sizes")


class _Part:
    """The searched words of some headlines, as arrays sorted by word, headline and position."""

    def __init__(self, places: pa.Table, mean_words: float, longest_phrase: int):
        word, ids, at, n_words = (places.column(c).to_numpy() for c in ("number", "id", "at", "n_words"))
        self.ids, text = np.unique(ids, return_inverse=True)
        order = np.lexsort((at, text, word))
        word, text, at, n_words = word[order], text[order], at[order], n_words[order]
        # A gap between headlines keeps phrases from running from one into the next.
        self.width = int(n_words.max()) + longest_phrase
        self.spots = text * self.width + at
        first = np.flatnonzero(np.r_[True, (word[1:] != word[:-1]) | (text[1:] != text[:-1])])
        tf = np.diff(np.r_[first, len(word)])
        self.texts = text[first]
        self.gain = 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * n_words[first] / mean_words))
        words, start = np.unique(word[first], return_index=True)
        self.most = dict(zip(words.tolist(), np.maximum.reduceat(self.gain, start).tolist()))
        self.held = dict(zip(words.tolist(), map(slice, start.tolist(), [*start[1:].tolist(), len(first)])))
        edges = np.r_[first[start], len(word)].tolist()
        self.said = dict(zip(words.tolist(), map(slice, edges, edges[1:])))
        self.score = np.zeros(len(self.ids))

    def with_phrase(self, phrase: list[int]) -> np.ndarray:
        """Headlines that hold the words of ``phrase`` next to each other."""
        if not all(w in self.said for w in phrase):
            return np.empty(0, np.int64)
        (i, spots), *others = sorted(((i, self.spots[self.said[w]]) for i, w in enumerate(phrase)), key=lambda x: len(x[1]))
        starts = spots - i
        for i, spots in others:
            starts = starts[spots[np.minimum(np.searchsorted(spots, starts + i), len(spots) - 1)] == starts + i]
        return np.unique(starts // self.width)

    def best(self, words: list[int], weights: list[float], phrase: list[int], places: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``places`` best headlines for words given from rare to frequent."""
        terms = [(self.held[w], x, x * self.most[w]) for w, x in zip(words, weights) if w in self.held]
        found, floor, score = self.with_phrase(phrase) if phrase else np.empty(0, np.int64), 0.0, self.score
        open_to_all, touched, left = not phrase, [found], sum(t[2] for t in terms)
        for span, weight, most in terms:
            texts = self.texts[span]
            # Once the words left can't lift a new headline among the best, only those found are looked up.
            if open_to_all and left < floor - NEARLY:
                open_to_all = False
            if open_to_all:
                new = texts[score[texts] == 0]
                score[texts] += weight * self.gain[span]
                touched.append(new)
                found = np.concatenate([found, new])
            else:
                found = found[score[found] + left >= floor - NEARLY]
                at = np.minimum(np.searchsorted(texts, found), len(texts) - 1)
                hit = texts[at] == found
                score[found[hit]] += weight * self.gain[span][at[hit]]
            left -= most
            if len(found) >= places:
                floor = np.partition(score[found], -places)[-places]
        found = found[score[found] >= floor - NEARLY]
        rounded = np.round(score[found], 6)
        top = np.lexsort((found, -rounded))[:places]
        for t in touched:
            score[t] = 0
        return self.ids[found[top]], rounded[top]


def _best_of_part(mean_words: float, places: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def best(held: pa.Table, searches: pa.Table) -> pa.Table:
        keys, ids, scores = [np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty(0)]
        if held.num_rows and searches.num_rows:
            asked = [searches.column(c).to_pylist() for c in ("search_id", "words", "weights", "phrase")]
            part = _Part(held, mean_words, max(map(len, asked[3])))
            for key, words, weights, phrase in zip(*asked):
                i, s = part.best(words, weights, phrase, places)
                keys.append(np.full(len(i), key)), ids.append(i), scores.append(s)
        return pa.table({"search_id": np.concatenate(keys), "id": np.concatenate(ids), "score": np.concatenate(scores)})

    return best


def ranked_search(spark: SparkSession, index: str, searches: DataFrame, places: int = 10) -> DataFrame:
    """``search_id, rank, id, score``: the ``places`` most relevant headlines of each search.

    ``searches`` holds ``search_id, words, phrase``. A headline matches if it has one of the words and, where
    there is a phrase, all its words next to each other. Relevance is BM25 over the distinct words of both,
    rounded to six decimals; equal scores go by id. Searches without any word find nothing.
    """
    sizes = spark.read.parquet(f"{index}/sizes").first()
    wanted = searches.select("search_id", F.flatten(F.transform(F.coalesce("words", F.array().cast("array<string>")), words)).alias("own"), words(F.col("phrase")).alias("phrase"))
    terms = wanted.select("search_id", F.size("phrase").alias("n_phrase"), F.explode(F.array_distinct(F.concat("own", "phrase"))).alias("word"), "phrase")
    # Where the word stands in the phrase, once per occurrence.
    at = F.filter(F.sequence(F.lit(0), F.greatest(F.size("phrase") - 1, F.lit(0))), lambda i: F.get("phrase", i) == F.col("word"))
    terms = terms.select("search_id", "n_phrase", "word", at.alias("at"))
    numbers = stored(terms.select("word").distinct().select("word", _bucket(F.col("word"), sizes["buckets"]), F.monotonically_increasing_id().alias("number")), "searched-words")
    postings = spark.read.schema(POSTINGS).parquet(f"{index}/postings")
    found = postings.join(broadcast_if_small(numbers), ["bucket", "word"]).select("number", "id", "positions", "n_words")
    df, n = F.count(F.lit(1)), F.lit(sizes["n_texts"])
    weights = found.groupBy("number").agg(F.log(1 + (n - df + 0.5) / (df + 0.5)).alias("weight"))
    weighed = terms.join(numbers.drop("bucket").join(weights, "number"), "word")
    in_phrase = F.flatten(F.collect_list(F.transform("at", lambda i: F.struct(i.alias("at"), F.col("number").alias("number")))))
    asked = weighed.groupBy("search_id", "n_phrase").agg(F.sort_array(F.collect_list(F.struct("weight", "number")), asc=False).alias("t"), F.array_sort(in_phrase).alias("p"))
    # A phrase with a word that no headline has finds nothing.
    asked = asked.where(F.size("p") == F.col("n_phrase")).select("search_id", F.col("t.number").alias("words"), F.col("t.weight").alias("weights"), F.col("p.number").alias("phrase"))
    parts, shares = sizes["n_texts"] // PART_TEXTS + 1, searches.count() // PART_SEARCHES + 1
    every = lambda k: F.explode(F.sequence(F.lit(0), F.lit(k - 1)))
    held = found.select("number", "id", "n_words", F.explode("positions").alias("at"), F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int").alias("part")).select("*", every(shares).alias("share"))
    asked = asked.select("*", F.pmod(F.xxhash64("search_id"), F.lit(shares)).cast("int").alias("share")).select("*", every(parts).alias("part"))
    scored = held.groupBy("part", "share").cogroup(asked.groupBy("part", "share")).applyInArrow(_best_of_part(sizes["mean_words"], places), "search_id long, id long, score double")
    best = F.row_number().over(Window.partitionBy("search_id").orderBy(F.desc("score"), "id"))
    return scored.withColumn("rank", best).where(F.col("rank") <= places).select("search_id", "rank", "id", "score")
