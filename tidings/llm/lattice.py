"""Likelihood of texts under a subword model that sums over every way to segment each word.

A public tokenizer's pieces and their scores start the model; expectation-maximisation over the
corpus' word counts re-estimates them. The forward recursion runs in log space over all
words of a length at once. Within a text, words that it has used before become more likely.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.llm.common import stored

SPACE = "▁"  # how pieces mark the start of a word
#: Row of the word counts that holds the number of texts; no word contains a blank.
END = b" "
BASE, MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xFF51AFD7ED558CCD)
BYTE_SHARE = 1e-4  # of probability for characters without a piece, spread over 256 bytes
LN10 = float(np.log(10))


def words_of(text: str | None) -> list[bytes]:
    """Words between ASCII white space, with A-Z in lower case and other letters as they are."""
    return (text or "").encode().lower().split()


class Pieces:
    """Pieces with log probabilities, found by hashes of character runs."""

    def __init__(self, pieces: list[str], logp: np.ndarray, end: float):
        self.pieces, self.logp, self.end = pieces, logp.astype("f8"), end
        self.longest = max(map(len, pieces), default=1)
        keys = np.asarray([self._hash(p) for p in pieces], "u8")
        self.bits = np.uint64(64 - 18)
        self.slots, self.at = np.zeros(1 << 18, "u8"), np.full(1 << 18, -1, "i4")
        for i, k in enumerate(keys):
            s = int(k) * int(MIX) % (1 << 64) >> 46
            while self.at[s] >= 0:
                s = (s + 1) % len(self.at)
            self.slots[s], self.at[s] = k, i

    @staticmethod
    def _hash(piece: str) -> int:
        h = 0
        for c in piece:
            h = (h * int(BASE) + ord(c) + 1) % (1 << 64)
        return h

    def find(self, h: np.ndarray) -> np.ndarray:
        """Index of the piece with each hash, or -1."""
        s = ((h * MIX) >> self.bits).astype("i8")
        out = np.where(self.slots[s] == h, self.at[s], -1)
        todo = np.nonzero((out < 0) & (self.at[s] >= 0))
        while len(todo[0]):
            s[todo] = (s[todo] + 1) % len(self.at)
            now = s[todo]
            out[todo] = np.where(self.slots[now] == h[todo], self.at[now], -1)
            more = (out[todo] < 0) & (self.at[now] >= 0)
            todo = tuple(t[more] for t in todo)
        return out

    def _steps(self, codes: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """``(length, piece, log probability)`` of the runs of each length, by word and start."""
        h = np.zeros(codes.shape, "u8")
        for n in range(1, min(self.longest, codes.shape[1]) + 1):
            h = h[:, : codes.shape[1] - n + 1] * BASE + codes[:, n - 1 :].astype("u8") + np.uint64(1)
            found = self.find(h)
            score = np.where(found >= 0, self.logp[found], -np.inf)
            if n == 1:  # characters without a piece are spelled in bytes
                size = 1 + (codes > 0x7F) + (codes > 0x7FF) + (codes > 0xFFFF)
                score = np.where(found >= 0, score, size * np.log(BYTE_SHARE / 256))
            yield n, found, score

    def groups(self, words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Positions and code points of words of the same length, a bounded number of characters at a time."""
        texts = [SPACE + w.decode() for w in words]
        sizes = np.fromiter(map(len, texts), "i8", len(texts))
        for size in np.unique(sizes):
            at = np.flatnonzero(sizes == size)
            for part in np.array_split(at, -(-len(at) * int(size) // 500_000)):
                yield part, np.frombuffer("".join([texts[i] for i in part]).encode("utf-32-le"), "<u4").reshape(len(part), size)

    def log_likelihood(self, words: list[bytes]) -> np.ndarray:
        """Natural log of each word's probability over all its segmentations."""
        out = np.empty(len(words))
        for part, codes in self.groups(words):
            out[part] = self._forward(codes, list(self._steps(codes)))[:, -1]
        return out

    @staticmethod
    def _forward(codes: np.ndarray, steps: list) -> np.ndarray:
        alpha = np.full((codes.shape[1] + 1, len(codes)), -np.inf)
        alpha[0] = 0
        for j in range(1, codes.shape[1] + 1):
            terms = np.stack([alpha[j - n] + score[:, j - n] for n, _, score in steps[:j]])
            most = terms.max(0)
            alpha[j] = most + np.log(np.exp(terms - most).sum(0))
        return alpha.T

    def expected_counts(self, words: list[bytes], times: np.ndarray) -> np.ndarray:
        """How often each piece is used, expected over all segmentations of the words."""
        total = np.zeros(len(self.pieces))
        for part, codes in self.groups(words):
            steps = list(self._steps(codes))
            length = codes.shape[1]
            alpha = self._forward(codes, steps)
            beta = np.full((length + 1, len(codes)), -np.inf)
            beta[length] = 0
            for i in range(length - 1, -1, -1):
                terms = np.stack([score[:, i] + beta[i + n] for n, _, score in steps[: length - i]])
                most = terms.max(0)
                beta[i] = most + np.log(np.exp(terms - most).sum(0))
            beta = beta.T - alpha[:, -1:]
            for n, found, score in steps:
                use = np.exp(alpha[:, : length - n + 1] + score + beta[:, n:]) * times[part, None]
                real = found >= 0
                total += np.bincount(found[real], use[real], len(total))
        return total


def start_pieces(model_path: str) -> Pieces:
    """Pieces of a SentencePiece model that can occur in lower-cased words; Zipf's law turns merge ranks into probabilities."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_path)
    ids = [i for i in range(model.get_piece_size()) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
    found = {p: model.get_score(i) for i in ids if (p := model.id_to_piece(i)).rfind(SPACE) < 1 and p.encode().lower() == p.encode()}
    score = np.asarray(list(found.values()))
    weight = 1 / (1 + score.max() - score) if len(score) else score
    return Pieces(list(found), np.log(weight / weight.sum() * 0.999), float(np.log(1e-3)))


def count_words(docs: DataFrame, groups: list[str], max_held: int = 500_000) -> DataFrame:
    """``word, n, by`` over all rows of ``docs`` (``text``, ``grp``), counted in each task before the shuffle.

    ``by`` splits ``n`` by the values in ``groups``; rows of other groups count in ``n`` alone.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place = {g: i for i, g in enumerate(groups)}
        held: list[Counter] = [Counter() for _ in range(len(groups) + 1)]
        for batch in batches:
            for text, group in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                counter = held[place.get(group, len(groups))]
                counter[END] += 1
                counter.update(words_of(text))
            if sum(map(len, held)) > max_held:
                yield from rows(held)
                held = [Counter() for _ in held]
        yield from rows(held)

    def rows(held: list[Counter]) -> Iterator[pa.RecordBatch]:
        for g, counter in enumerate(held):
            keys, n = list(counter), list(counter.values())
            for i in range(0, len(keys), 50_000):
                part = keys[i : i + 50_000]
                yield pa.RecordBatch.from_arrays([pa.array(part, pa.binary()), pa.array([g] * len(part), pa.int32()), pa.array(n[i : i + 50_000], pa.int64())], names=["word", "g", "n"])

    each = [F.sum(F.when(F.col("g") == i, F.col("n")).otherwise(0)) for i in range(len(groups))]
    counted = docs.select("text", "grp").mapInArrow(run, "word binary, g int, n long").groupBy("word")
    return counted.agg(F.sum("n").alias("n"), F.array(*each).cast("array<long>").alias("by"))


def fit(counts: DataFrame, pieces: Pieces, rounds: int = 2) -> Pieces:
    """Re-estimate the pieces' probabilities on ``word, n`` rows; only one number per piece is gathered."""
    texts = (counts.where(F.col("word") == F.lit(END)).agg(F.sum("n")).collect()[0][0]) or 0
    for _ in range(rounds if texts else 0):
        shared = counts.sparkSession.sparkContext.broadcast(pieces)

        def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(len(shared.value.pieces))
            for batch in batches:
                total += shared.value.expected_counts(batch.column(0).to_pylist(), batch.column(1).to_numpy())
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(total[used])], names=["piece", "times"])

        found = counts.where(F.col("word") != F.lit(END)).mapInArrow(expect, "piece int, times double").groupBy("piece").agg(F.sum("times").alias("times")).collect()
        times = np.full(len(pieces.pieces), 0.01)
        for r in found:
            times[r["piece"]] += r["times"]
        total = times.sum() + texts
        pieces = Pieces(pieces.pieces, np.log(times / total * (1 - BYTE_SHARE)), float(np.log(texts / total)))
    return pieces


def score_texts(docs: DataFrame, counts: DataFrame, pieces: Pieces, head_words: int = 200_000, steady: float = 1_000.0, concentration: float = 2_000.0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score, score`` per row, scores as log10 probabilities.

    Tokens are the words and one end per text. ``base_score`` is the add-one word model of
    ``counts``. ``score`` is the model's: a word's probability is the sum over its segmentations,
    blended with the word's own frequency (the segmentations get the share of words seen once,
    which estimates how many words are new). The ``head_words`` most frequent words have
    frequencies of their own per group in ``counts``, and a text's probability is the mean over
    the groups, weighted by their sizes. These words are looked up in a table of that bounded
    size; all rarer words are joined with their counts, so counts of any size work.

    A text repeats its own words, so its word probabilities are drawn from a Dirichlet distribution
    around the model's, as if ``concentration`` words had been read before: after i words, k of them w,
    the next is w with probability (k + concentration * p(w)) / (i + concentration). For repeats of
    words outside the table the second term is too small to matter and left out.
    Null and empty texts are one end token; repeated and null ids keep their rows; an
    empty table gives no rows; other columns are ignored.
    """
    spark = docs.sparkSession
    total, distinct, once = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.count(F.when(F.col("n") == 1, 1))).collect()[0]
    floor = total + distinct + 1
    ends = counts.where(F.col("word") == F.lit(END)).collect()
    texts, group_texts = (float(ends[0]["n"]), np.asarray(ends[0]["by"], "f8")) if ends else (0.0, np.zeros(0))
    head = counts.where(F.col("word") != F.lit(END)).orderBy(F.desc("n"), "word").limit(head_words).toArrow()
    keys, n = head.column("word").to_pylist(), np.asarray(head.column("n"), "f8")
    by = np.asarray(head.column("by").combine_chunks().flatten(), "f8").reshape(len(keys), -1).T if keys else np.zeros((0, 0))
    starts = np.asarray([p.startswith(SPACE) for p in pieces.pieces], bool)
    boundary = float(np.exp(pieces.end) / (np.exp(pieces.end) + np.exp(pieces.logp[starts]).sum()))
    share = 1 - max(once, 1) / total if total > 1 else 0.0
    end = share * texts / max(total, 1) + (1 - share) * boundary
    lattice = np.log(1 - share) + pieces.log_likelihood(keys)
    known = np.exp(np.logaddexp(lattice, np.log(np.maximum(share * n / max(total, 1), 1e-300))))
    # Frequencies per group share out the head's probability; groups with few words stay close to all.
    by_group = (by + steady * known / max(known.sum(), 1e-300)) / (by.sum(1, keepdims=True) + steady) * known.sum()
    scale = concentration / (1 - end)  # p(w) is the probability of w given that the text goes on
    weights = scale * (np.vstack([known, by_group]).T if keys else np.zeros((0, 1 + len(group_texts))))
    sizes = np.append(max(texts - group_texts.sum(), 0), group_texts) + 1
    prior = np.log(sizes / sizes.sum())
    shared = spark.sparkContext.broadcast((pieces, {k: i for i, k in enumerate(keys)}, np.log10((n + 1) / floor), np.ascontiguousarray(weights), prior))
    names = ["row", "doc_id", "word", "times", "n_tokens", "n_known", "base", "score"]
    types = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.float64()]

    def head_score(here: np.ndarray, weights: np.ndarray, prior: np.ndarray) -> float:
        """Natural log of the product of k + weight over the words of the table, as a mean over the groups."""
        here = np.sort(here)
        at, first = np.arange(len(here)), np.zeros(len(here), "i8")
        first[1:] = at[1:] * (here[1:] != here[:-1])
        before = at - np.maximum.accumulate(first)
        each = prior.copy()
        for i in range(0, len(here), 50_000):
            factor = weights.take(here[i : i + 50_000], 0)
            factor += before[i : i + 50_000, None]
            each += np.log(factor, out=factor).sum(0)
        return float(each.max() + np.log(np.exp(each - each.max()).sum()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, index, base, weights, prior = shared.value
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            rare: list[tuple] = []
            whole: list[tuple] = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = words_of(text)
                at = np.fromiter([index.get(w, -1) for w in words], "i8", len(words))
                here = at[at >= 0]
                others = Counter([words[i] for i in np.flatnonzero(at < 0)])
                rare += [(row, doc_id, w, k) for w, k in others.items()]
                score = head_score(here, weights, prior) + len(others) * math.log(scale) + sum(math.lgamma(k) for k in others.values() if k > 2)
                score += math.lgamma(concentration) - math.lgamma(concentration + len(words)) + len(words) * math.log(1 - end) + math.log(end)
                # The row of the text itself has a key that no word has.
                whole.append((row, doc_id, b" %d" % row, 0, len(words) + 1, len(here) + (texts > 0), float(base[here].sum()) + np.log10((texts + 1) / floor), score / LN10))
                row += 1
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*whole), types)], names=names)
            if rare:
                new = list({r[2] for r in rare})
                value = dict(zip(new, model.log_likelihood(new).tolist()))
                cols = [*zip(*rare)]
                none = [0] * len(rare)
                cols += [none, none, none, [value[w] for w in cols[2]]]
                for i in range(0, len(rare), 50_000):
                    yield pa.RecordBatch.from_arrays([pa.array(c[i : i + 50_000], t) for c, t in zip(cols, types)], names=names)

    rows = docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(run, "row long, doc_id long, word binary, times long, n_tokens long, n_known long, base double, score double")
    joined = rows.join(counts.select("word", F.col("n").alias("c")), "word", "left")
    c, rare = F.coalesce("c", F.lit(0)), F.col("times") > 0
    blended = F.log10(F.lit(share) * c / F.lit(float(max(total, 1))) + F.lit(1 - share) * F.exp("score"))
    # Very long words underflow outside log space; there the lattice decides alone.
    blended = F.when((c > 0) | (F.col("score") > -600), blended).otherwise((F.col("score") + F.log(F.lit(1 - share))) / LN10)
    return (
        joined.groupBy("row")
        .agg(
            F.max("doc_id").alias("doc_id"),
            F.sum("n_tokens").alias("n_tokens"),
            F.sum(F.when(rare & (c > 0), F.col("times")).otherwise(F.col("n_known"))).alias("n_known"),
            F.sum(F.when(rare, F.col("times") * F.log10((c + 1) / F.lit(float(floor)))).otherwise(F.col("base"))).alias("base_score"),
            F.sum(F.when(rare, blended).otherwise(F.col("score"))).alias("score"),
        )
        .select("doc_id", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")
    )


def learn_and_score(docs: DataFrame, training: DataFrame, model_path: str, group_col: str | None = "lang", rounds: int = 2, max_groups: int = 8) -> DataFrame:
    """Count the words of ``training`` texts, fit the pieces to them and score all ``docs``.

    The ``max_groups`` largest values of ``group_col`` get word frequencies of their own.
    """
    texts = training.select(F.col("text").cast("string").alias("text"), (F.col(group_col).cast("string") if group_col else F.lit(None).cast("string")).alias("grp"))
    sizes = texts.where("grp is not null").groupBy("grp").count().orderBy(F.desc("count"), "grp").limit(max_groups).collect()
    counts = stored(count_words(texts, [r["grp"] for r in sizes]), "word-counts")
    return score_texts(docs, counts, fit(counts, start_pieces(model_path), rounds))
