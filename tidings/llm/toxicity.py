"""Toxicity of texts from their nearest labelled examples.

Texts are TF-IDF vectors over the words and word beginnings that tell the two classes apart. The nearest
examples by cosine are found exactly: the inverted index is cut into blocks of examples, the
largest weight of each term in each block bounds what a block can score, and blocks are read in
the order of their bounds until none can still change the result. The neighbours vote by their
similarity, each standing for the labelled rows it was sampled from, which keeps scores calibrated.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidings.llm.common import map_arrow, stored

BLOCK = 64


WORD = re.compile(r"[^\W_]+")
#: Letters of scripts without spaces between words (Thai, Lao, Burmese, Khmer, Japanese, Chinese).
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]{2,}")


def word_terms(run: str) -> tuple[str, ...]:
    """The terms in a run of characters without white space: words, beginnings of longer ones, and pairs of letters where words aren't spaced."""
    out = []
    for word in WORD.findall(run):
        out.append(word)
        out += [f"{word[:n]}*" for n in (4, 5, 6, 7) if len(word) > n]
        if not word.isascii():
            out += [part[i : i + 2] for part in UNSPACED.findall(word) for i in range(len(part) - 1)]
    return tuple(out)


def terms(text: str | None) -> Counter:
    """How often each term occurs in the whole text, in lower case and without punctuation."""
    out: Counter = Counter()
    for run, n in Counter((text or "").lower().split()).items():
        for term in word_terms(run):
            out[term] += n
    return out


class TermFinder:
    """The terms of texts that are in ``chosen``; runs of characters without any are remembered and skipped."""

    def __init__(self, chosen: Iterable[str], max_runs: int = 50_000):
        self.chosen, self.without, self.max_runs = frozenset(chosen), set(), max_runs

    def find(self, text: str | None) -> Counter:
        out: Counter = Counter()
        runs = (text or "").lower().split()
        new = set(runs) - self.without
        if new:
            held = {run: [t for t in word_terms(run) if t in self.chosen] for run in new}
            if len(self.without) < self.max_runs:
                self.without.update(run for run, found in held.items() if not found and len(run) < 50)
            telling = {run: found for run, found in held.items() if found}
            if telling:
                for run, n in Counter(filter(telling.__contains__, runs)).items():
                    for term in telling[run]:
                        out[term] += n
        return out


class ExampleIndex:
    """Inverted index of the examples with block maxima; ``nearest`` is exact."""

    def __init__(self, ids: np.ndarray, toxic: np.ndarray, weight: np.ndarray, rows: list[dict[str, int]], vocabulary: dict[str, float]):
        self.columns = {t: i for i, t in enumerate(vocabulary)}
        self.finder = TermFinder(vocabulary)
        self.idf = np.asarray(list(vocabulary.values()), "f4")
        n = -(-max(len(ids), 1) // BLOCK) * BLOCK
        vectors = np.zeros((n, len(vocabulary)), "f4")
        for i, row in enumerate(rows):
            at, w = self.vector(row)
            vectors[i, at] = w
        # Examples that share their strongest term lie in the same block, so that few blocks have high bounds.
        order = np.lexsort((ids, vectors[: len(ids)].argmax(1) if len(vocabulary) else ids))
        self.ids, self.toxic, self.weight = ids[order], toxic[order], weight[order]
        used = np.zeros_like(vectors)
        used[: len(ids)] = vectors[order]
        self.postings = np.ascontiguousarray(used.T.reshape(len(vocabulary), n // BLOCK, BLOCK))
        self.highest = self.postings.max(2)
        empty = ~vectors[: len(ids)].any(1)[order]
        all_weight = self.weight.sum()
        self.prior = float(self.weight @ self.toxic / all_weight) if all_weight else 0.0
        # Texts without any telling term are judged by the examples without one.
        self.unseen = (float(self.weight[empty] @ self.toxic[empty]) + self.prior) / (float(self.weight[empty].sum()) + 1)

    def vector(self, counts: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
        found = [(self.columns[t], n) for t, n in counts.items() if t in self.columns]
        at = np.asarray([i for i, _ in found], "i8")
        w = (1 + np.log(np.asarray([n for _, n in found], "f4"))) * self.idf[at]
        return at, w / max(float(np.sqrt(w @ w)), 1e-9)

    def nearest(self, at: np.ndarray, w: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and cosines of the ``k`` nearest examples above 0; equal ones by id."""
        bound = w @ self.highest[at]
        order = np.argsort(-bound, kind="stable")
        seen, scores, done, step = [], [], 0, 2
        least = 0.0
        while done < len(order) and bound[order[done]] > 0 and bound[order[done]] >= least - 1e-6:
            now = order[done : done + step]
            scores.append(np.tensordot(w, self.postings[at[:, None], now], 1).ravel())
            seen.append((now[:, None] * BLOCK + np.arange(BLOCK)).ravel())
            done, step = done + step, step * 2
            every = np.concatenate(scores)
            if len(every) >= k:
                least = float(np.partition(every, -k)[-k])
        if not seen:
            return np.empty(0, "i8"), np.empty(0, "f4")
        at_, s = np.concatenate(seen), np.concatenate(scores)
        real = (s > 0) & (at_ < len(self.ids))
        at_, s = at_[real], s[real]
        best = np.lexsort((self.ids[at_], -np.round(s, 6)))[:k]
        return at_[best], s[best]

    def score(self, text: str | None, k: int, strength: float = 0.5) -> tuple[float, list[dict]]:
        at, w = self.vector(self.finder.find(text))
        if not len(at):
            return self.unseen, []
        found, cosine = self.nearest(at, w, k)
        vote = cosine * self.weight[found]
        score = (float(vote @ self.toxic[found]) + strength * self.prior) / (float(vote.sum()) + strength)
        return min(max(score, 0.0), 1.0), [
            {"doc_id": int(self.ids[i]), "toxic": int(self.toxic[i]), "cosine": float(c)} for i, c in zip(found[:3], cosine[:3])
        ]


def document_frequencies(docs: DataFrame, chosen: list[str]) -> tuple[int, dict[str, int]]:
    """The number of all documents and of those that hold each of the ``chosen`` terms, added up in each task first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder, held = TermFinder(chosen), Counter()
        for batch in batches:
            held[""] += batch.num_rows  # no term is empty
            for text in batch.column(0).to_pylist():
                held.update(finder.find(text).keys())
        yield pa.RecordBatch.from_arrays([pa.array(list(held), pa.string()), pa.array(list(held.values()), pa.int64())], names=["term", "n"])

    counted = docs.select(F.col("text").cast("string")).mapInArrow(count, "term string, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()
    found = {r["term"]: r["n"] for r in counted}
    return found.pop("", 0), found


def learn(docs: DataFrame, labels: DataFrame, usable: Column | None = None, max_examples: int = 4_000, min_ratio: float = 3.0, min_gain: float = 0.01) -> ExampleIndex:
    """Index of at most ``max_examples`` labelled documents of each class over the terms that tell the classes apart.

    ``usable`` is a condition on ``doc_id`` that keeps rows out of the training. The sample takes
    the rows whose hashed id is lowest; labels that are null or unclear (an id with both) are
    left out. Terms are chosen if they are surely more frequent in toxic examples, ``min_ratio``
    times at least, and tell ``min_gain`` nats an example about the class; how rare they are is counted over all ``docs``.
    """
    spark = docs.sparkSession
    marks = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull()).select("doc_id", "toxic")
    marks = marks.where(usable) if usable is not None else marks
    marks = marks.groupBy("doc_id").agg(F.min("toxic").alias("toxic"), F.max("toxic").alias("most")).where("toxic = most").drop("most")
    sizes = {r["toxic"]: r["n"] for r in marks.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    chosen = marks.where("toxic = 1").orderBy(F.xxhash64("doc_id")).limit(max_examples)
    chosen = chosen.unionByName(marks.where("toxic = 0").orderBy(F.xxhash64("doc_id")).limit(max_examples))
    texts = docs.select(F.col("doc_id"), F.col("text").cast("string")).join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"])

    def counted(batch) -> dict:
        found = [terms(t) for t in batch.column(1).to_pylist()]
        return {"doc_id": batch.column(0), "toxic": batch.column(2), "terms": [list(f) for f in found], "times": [list(f.values()) for f in found]}

    sample = stored(map_arrow(texts.select(F.col("doc_id").cast("long"), "text", F.col("toxic").cast("int")), counted, "doc_id long, toxic int, terms array<string>, times array<int>"), "toxic-examples")
    drawn = {r["toxic"]: r["n"] for r in sample.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    n1, n0 = max(drawn.get(1, 0), 1), max(drawn.get(0, 0), 1)
    stats = sample.select("toxic", F.explode("terms").alias("term")).groupBy("term").agg(F.sum("toxic").alias("in1"), F.sum(1 - F.col("toxic")).alias("in0")).where("in1 + in0 >= 5")
    # Log-likelihood ratio of the term's presence in the two classes.
    both = (F.col("in1") + F.col("in0")) / (n1 + n0)
    part = lambda k, n, p: k * F.log((k + 1e-9) / (n * p)) + (n - k) * F.log((n - k + 1e-9) / (n * (1 - p) + 1e-9))
    gain = part(F.col("in1"), n1, both) + part(F.col("in0"), n0, both)
    # Words that toxic texts merely use somewhat more, as those of their commonest language, say nothing.
    in1, in0 = (F.col("in1") + 0.5) / n1, (F.col("in0") + 0.5) / n0
    telling = stats.where((gain > F.greatest(F.lit(8.0), F.lit(min_gain * (n1 + n0)))) & (in1 / in0 >= min_ratio)).orderBy("term").collect()
    weights = {1: sizes.get(1, 0) / n1, 0: sizes.get(0, 0) / n0}
    n_all, holders = document_frequencies(docs, [r["term"] for r in telling])
    vocabulary = {r["term"]: float(np.log((1 + n_all) / (1 + holders.get(r["term"], 0))) + 1) for r in telling}
    keep = spark.createDataFrame([(t,) for t in vocabulary], "term string")
    pairs = sample.select("doc_id", "toxic", F.explode(F.arrays_zip("terms", "times")).alias("x")).select("doc_id", F.col("x.terms").alias("term"), F.col("x.times").alias("n"))
    pairs = pairs.join(F.broadcast(keep), "term").groupBy("doc_id").agg(F.collect_list(F.struct("term", "n")).alias("x"))
    rows = sample.select("doc_id", "toxic").join(pairs, "doc_id", "left").orderBy("doc_id").collect()
    toxic = np.asarray([r["toxic"] for r in rows], "f4")
    return ExampleIndex(
        np.asarray([r["doc_id"] for r in rows], "i8"), toxic, np.where(toxic > 0, weights[1], weights[0]).astype("f4"), [{x["term"]: x["n"] for x in r["x"] or ()} for r in rows], vocabulary
    )


def score_toxicity(docs: DataFrame, index: ExampleIndex, k: int = 15, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, score, evidence`` per row: the vote of the ``k`` nearest examples and the three nearest ones.

    Null and empty texts, and texts without a telling term, get the share of toxic examples among
    such texts. Rows are independent: repeated and null ids keep their rows; an empty table gives
    no rows; other columns are ignored. The index is bounded by the parameters of ``learn``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(index)

    def rows(batch) -> dict:
        found = [shared.value.score(t, k) for t in batch.column(1).to_pylist()]
        return {"doc_id": batch.column(0), "score": [s for s, _ in found], "evidence": [e for _, e in found]}

    return map_arrow(
        docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")), rows, "doc_id long, score double, evidence array<struct<doc_id:long,toxic:int,cosine:double>>"
    )


def toxicity_column(spark: SparkSession, index: ExampleIndex, k: int = 15):
    """A function from a text column to its toxicity, for filters that keep all other columns in place."""
    shared = spark.sparkContext.broadcast(index)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(t, k)[0] for t in texts], dtype="float64")

    return score
