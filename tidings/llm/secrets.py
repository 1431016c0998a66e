"""Find credentials in texts: fixed patterns, and formats learnt as probabilistic automata.

The patterns label credentials in the corpus itself. From a bounded sample of them a prefix tree
per kind is built and its states are merged where their statistics agree (ALERGIA), which gives an
automaton of the format. Every other credential-like run of characters in every text is then
scored: it is a secret if an automaton explains it as well as its own examples and far better than
the automaton of ordinary words does.
"""

from __future__ import annotations

import hashlib
import math
import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Callable
from itertools import chain

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidings.llm.common import map_arrow, stored

KINDS = ("assign", "access", "hex", "format")
ASSIGN = re.compile(r"(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
KEYWORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
#: What may be a credential without a keyword: a run with a digit and a letter, or a long one with capitals inside.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z0-9+/_=-]{8})(?:(?=[A-Za-z+/_=-]*+[0-9])(?=[0-9+/_=-]*+[A-Za-z])|(?=[A-Za-z0-9+/_=-]{16})(?=(?:[^a-z\W]*+[a-z]++[A-Z]){2}))[A-Za-z0-9+/_=-]++")
#: Shorter runs than this need more evidence in all than a run of this length, by this factor.
FULL_LENGTH, SHORT_EVIDENCE = 16, 1.5
WORD = re.compile(r"[^\W_]{8,}")
SCAN = (
    "doc_id long, base array<struct<kind:int,start:int,end:int>>, labelled array<struct<kind:int,value:string>>, "
    "others array<struct<start:int,end:int,value:string>>, word string"
)


def base_spans(text: str) -> list[tuple[int, int, int, str]]:
    """``(start, kind, end, credential)`` of the fixed patterns, ordered by start, then kind."""
    found = []
    low = text.lower()
    if any(k in low for k in KEYWORDS):
        found += [(m.start(), 0, m.end(), m[1]) for m in ASSIGN.finditer(text) if len(m[1]) >= 8]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end(), m[0]) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end(), m[0]) for m in HEX.finditer(text)]
    return sorted(found)


def other_runs(text: str, base: list[tuple[int, int, int, str]]) -> list[tuple[int, int, str]]:
    """``(start, end, characters)`` of possible credentials that overlap no span of the patterns."""
    free = outside([(s, e) for s, _, e, _ in base])
    return [(m.start(), m.end(), m[0]) for m in CANDIDATE.finditer(text) if free(m.start(), m.end())]


def outside(spans: list[tuple[int, int]]) -> Callable[[int, int], bool]:
    """Whether a stretch of text overlaps none of ``spans``, which are ordered by start."""
    starts, ends = [], []
    for start, end in spans:
        if ends and start <= ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start)
            ends.append(end)

    def free(start: int, end: int) -> bool:
        i = bisect_right(ends, start)
        return i == len(starts) or starts[i] >= end

    return free


def _scan(batch) -> dict:
    out = defaultdict(list)
    for text in batch.column(1).to_pylist():
        text = text or ""
        base = base_spans(text)
        others = other_runs(text, base)
        free = outside(sorted([(s, e) for s, _, e, _ in base] + [(s, e) for s, e, _ in others]))
        word = next((m for m in chain(WORD.finditer(text, len(text) // 2), WORD.finditer(text)) if free(m.start(), m.end())), None)
        out["base"].append([{"kind": k, "start": s, "end": e} for s, k, e, _ in base])
        out["labelled"].append([{"kind": k, "value": v} for _, k, _, v in base])
        out["others"].append([{"start": s, "end": e, "value": v} for s, e, v in others])
        out["word"].append(word and word[0])
    return {"doc_id": batch.column(0), **out}


_CLASS = {**dict.fromkeys("0123456789", "0"), **dict.fromkeys("abcdef", "a"), **dict.fromkeys("ghijklmnopqrstuvwxyz", "g"), **dict.fromkeys("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "A")}
N_SYMBOLS = 10  # classes of characters, punctuation marks and the end


class FormatAutomaton:
    """Probabilistic automaton over classes of characters, merged from the prefix tree of examples."""

    def __init__(self, examples: list[str], alpha: float = 0.01):
        self.n, self.ends, self.to = [0], [0], [{}]  # to: symbol -> [times, next state]
        for value in examples:
            at = 0
            self.n[0] += 1
            for c in value:
                step = self.to[at].setdefault(_CLASS.get(c, c), [0, len(self.n)])
                if step[1] == len(self.n):
                    self.n.append(0), self.ends.append(0), self.to.append({})
                step[0] += 1
                at = step[1]
                self.n[at] += 1
            self.ends[at] += 1
        self.bound = math.sqrt(0.5 * math.log(2 / alpha))
        kept, edge = [0], sorted((s[1], 0, c) for c, s in self.to[0].items())
        while edge:
            q, parent, symbol = edge.pop(0)
            same = next((r for r in kept if self._alike(r, q)), None)
            if same is None:
                kept.append(q)
                edge += [(s[1], q, c) for c, s in self.to[q].items()]
            else:
                self.to[parent][symbol][1] = same
                self._fold(same, q)
                # Folding may have given kept states new branches of the tree.
                edge = sorted({(s[1], r, c) for r in kept for c, s in self.to[r].items() if s[1] not in kept})
        # What examples reach per character: the least typical one, the mean, and the spread of single characters.
        reached = [(self.log_likelihood(v) / max(len(v), 1), len(v)) for v in examples] or [(0.0, 1)]
        self.least, self.mean = min(r for r, _ in reached), sum(r for r, _ in reached) / len(reached)
        self.spread = math.sqrt(sum((r - self.mean) ** 2 * n for r, n in reached) / len(reached))

    def least_of(self, length: int) -> float:
        """What a credential of this length reaches per character; the mean of few characters varies more."""
        return self.least - 0.1 if length >= FULL_LENGTH else min(self.least - 0.1, self.mean - 3 * self.spread / math.sqrt(length))

    def _alike(self, a: int, b: int) -> bool:
        """Whether both states end and go on with the same frequencies, and so do their successors (Hoeffding bound)."""
        todo = [(a, b)]
        while todo:
            a, b = todo.pop()
            na, nb = self.n[a], self.n[b]
            most = self.bound * (1 / math.sqrt(na) + 1 / math.sqrt(nb))
            if abs(self.ends[a] / na - self.ends[b] / nb) > most:
                return False
            for c in self.to[a].keys() | self.to[b].keys():
                x, y = self.to[a].get(c), self.to[b].get(c)
                if abs((x[0] / na if x else 0) - (y[0] / nb if y else 0)) > most:
                    return False
                if x and y:
                    todo.append((x[1], y[1]))
        return True

    def _fold(self, into: int, tree: int) -> None:
        todo = [(into, tree)]
        while todo:
            a, b = todo.pop()
            self.n[a] += self.n[b]
            self.ends[a] += self.ends[b]
            for c, (times, target) in self.to[b].items():
                if c in self.to[a]:
                    self.to[a][c][0] += times
                    todo.append((self.to[a][c][1], target))
                else:
                    self.to[a][c] = [times, target]

    def log_likelihood(self, value: str, whole: bool = True) -> float:
        """Natural log of the probability of the format of ``value``, or of one that begins so; unseen steps get a small share."""
        at, total = 0, 0.0
        for c in value:
            step = self.to[at].get(_CLASS.get(c, c))
            total += math.log(((step[0] if step else 0) + 0.1) / (self.n[at] + 0.1 * N_SYMBOLS))
            at = step[1] if step else 0
        return total + math.log((self.ends[at] + 0.1) / (self.n[at] + 0.1 * N_SYMBOLS)) if whole else total


class Formats:
    """The automata of the labelled kinds against that of ordinary words."""

    def __init__(self, examples: dict[int, list[str]], min_gain: float):
        self.secret = [FormatAutomaton(examples[k]) for k in (0, 1, 2) if len(examples[k]) >= 5]
        self.plain = FormatAutomaton(examples[-1]) if examples[-1] else None
        self.min_gain = min_gain

    def match(self, value: str) -> bool:
        if not self.secret or not self.plain:
            return False
        whole = len(value) >= FULL_LENGTH
        plain = self.plain.log_likelihood(value, whole) / len(value)
        found = ((f.log_likelihood(value, whole) / len(value), f.least_of(len(value))) for f in self.secret)
        gain = self.min_gain * (1.0 if whole else SHORT_EVIDENCE * FULL_LENGTH / len(value))
        return any(likely >= least and likely - plain >= gain for likely, least in found)


def scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Spans of the patterns and all other candidates per row, found in one pass over the texts and stored."""
    return stored(map_arrow(docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")), _scan, SCAN), "secret-scan")


def learn_formats(scanned: DataFrame, max_examples: int = 500, min_gain: float = 0.7) -> Formats:
    """Formats from at most ``max_examples`` distinct examples of each kind and of ordinary words."""
    labelled = scanned.select(F.explode("labelled").alias("x")).select("x.kind", "x.value")
    words = scanned.where("word is not null").select(F.lit(-1).alias("kind"), F.col("word").alias("value"))
    # The examples are those with the lowest hashes; runs too long for a format teach nothing.
    distinct = labelled.unionByName(words).where(F.length("value") <= 200).distinct().withColumn("h", F.xxhash64("value"))
    by_kind = defaultdict(list)
    for kind in (-1, 0, 1, 2):
        for r in distinct.where(F.col("kind") == kind).orderBy("h", "value").limit(max_examples).collect():
            by_kind[kind].append(r["value"])
    return Formats(by_kind, min_gain)


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", max_examples: int = 500, min_gain: float = 0.7) -> DataFrame:
    """``doc_id, spans`` per row; ``spans`` is an array of ``(kind, start, end)`` in code points, end exclusive.

    Kinds: 0 assignments such as ``token = ...``, 1 access keys, 2 long hexadecimal runs, 3 other
    runs of eight characters or more whose format an automaton explains as well as its own examples and
    by at least ``min_gain`` nats a character better than ordinary words, short runs by more. Null and empty texts have no spans; rows are independent, so repeated and
    null ids keep their rows; an empty table gives no rows; other columns are ignored. A corpus
    without labelled credentials teaches no formats, and only the patterns apply.
    """
    scanned = scan(docs, id_col, text_col)
    formats = learn_formats(scanned, max_examples, min_gain)

    def score(batch) -> dict:
        spans = []
        for base, others in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            base += [{"kind": 3, "start": o["start"], "end": o["end"]} for o in others if formats.match(o["value"])]
            spans.append(sorted(base, key=lambda s: (s["start"], s["kind"])))
        return {"doc_id": batch.column(0), "spans": spans}

    return map_arrow(scanned.select("doc_id", "base", "others"), score, "doc_id long, spans array<struct<kind:int,start:int,end:int>>")


def span_digest(found: DataFrame) -> DataFrame:
    """``doc_id, n_assign, n_access, n_hex, base_sha256, spans`` with the spans as ``kind:start:end`` text."""
    names = F.array(*map(F.lit, KINDS))
    joined = lambda s: F.array_join(F.transform(s, lambda x: F.concat_ws(":", F.get(names, x["kind"]), x["start"], x["end"])), ",")
    count = lambda k: F.size(F.filter("spans", lambda x: x["kind"] == k)).cast("long")
    return found.select(
        "doc_id",
        count(0).alias("n_assign"),
        count(1).alias("n_access"),
        count(2).alias("n_hex"),
        F.sha2(F.encode(joined(F.filter("spans", lambda x: x["kind"] < 3)), "UTF-8"), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
    )


def redact(text: str | None, formats: Formats, mark: str = "[secret]") -> str | None:
    """``text`` with every credential replaced by ``mark``; overlapping ones become one."""
    if not text:
        return text
    base = base_spans(text)
    spans = sorted([(s, e) for s, _, e, _ in base] + [(s, e) for s, e, v in other_runs(text, base) if formats.match(v)])
    out, at = [], 0
    for start, end in spans:
        if end > at:
            if start >= at:
                out += [text[at:start], mark]
            at = end
    return "".join([*out, text[at:]])


def redaction_column(formats: Formats):
    """A function from a text column to the text without credentials, which leaves other columns in place."""

    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        return pd.Series([redact(t, formats) for t in texts], dtype="object")

    return clean
