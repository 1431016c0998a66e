"""Cost-balanced packing of tokenized documents into fixed-length training sequences.

Each task tokenizes its documents and packs them window by window (a few million tokens), so
nothing is shuffled and no group grows with the data. Inside a window the documents go, longest
first, to the sequence with the lowest estimated training cost that still has room for them; the
cost of a piece of n tokens is linear (feed-forward) plus quadratic (attention). A document
longer than a sequence first fills whole sequences; what fits nowhere whole is cut over the
remaining room. A window pads less than one sequence.
"""

from __future__ import annotations

import json
import unicodedata
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bytes of one token id: unsigned, little-endian.
WIDTH = 4


class WordEncoder:
    """Token ids of whole texts as bytes, the same as the tokenizer's own, with words looked up in a cache.

    White space always separates tokens, and words repeat, so most of the merge work is saved by
    remembering ids. The tokenizer file names how it splits the rest into words. Texts with special tokens or rare
    control characters, and tokenizers that split otherwise, go through the tokenizer itself.
    """

    def __init__(self, path: str, max_words: int = 400_000):
        import regex
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        spec = json.loads(self.tokenizer.to_str())
        steps = [n.get("type") for n in (spec.get("normalizer") or {}).get("normalizers", [])]
        splits = (spec.get("pre_tokenizer") or {}).get("pretokenizers", [{}])
        self.find = None
        if steps == ["NFC", "Replace", "Lowercase"] and splits[0].get("behavior") == "Removed" and splits[0].get("invert"):
            self.find = regex.compile(splits[0]["pattern"]["Regex"]).findall
        # Texts with special tokens, or with what Python alone counts as white space, are not split here.
        self.whole = [*(t["content"] for t in spec.get("added_tokens", [])), "\x1c", "\x1d", "\x1e", "\x1f"]
        self.words: dict[str, bytes] = {}  # by word as the tokenizer splits
        self.runs: dict[str, bytes] = {}  # by run of characters between white space
        self.max_words = max_words

    def _whole(self, text: str) -> bytes:
        return np.asarray(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def _learn(self, new: list[str]) -> dict[str, bytes]:
        """Ids of words, encoded together: white space between them keeps them apart."""
        code = self.tokenizer.encode(" ".join(new), add_special_tokens=False)
        ids, at = np.asarray(code.ids, "<u4"), np.asarray(code.word_ids)
        ends = np.searchsorted(at, np.arange(len(new)), "right") * WIDTH
        raw, start, out = ids.tobytes(), 0, {}
        for word, end in zip(new, ends.tolist()):
            out[word], start = raw[start:end], end
        return out

    def encode(self, texts: list[str | None]) -> list[bytes]:
        split = [[] if not t else None if self.find is None or any(w in t for w in self.whole) else t.split() for t in texts]
        runs, words = self.runs, self.words
        found = [rs and list(map(runs.get, rs)) for rs in split]
        fresh = {r for rs, ids in zip(split, found) if ids and None in ids for r, i in zip(rs, ids) if i is None}
        parts = {r: self.find(unicodedata.normalize("NFC", r).replace("Σ", "σ").lower()) for r in fresh}
        new = list({w for ws in parts.values() for w in ws if w not in words})
        learnt = words if len(words) < self.max_words else {}
        for i in range(0, len(new), 10_000):
            learnt.update(self._learn(new[i : i + 10_000]))
        more = {r: b"".join([words[w] if w in words else learnt[w] for w in ws]) for r, ws in parts.items()}
        if len(runs) < self.max_words:
            runs.update(more)
        out = []
        for text, rs, ids in zip(texts, split, found):
            if ids and None in ids:
                ids = [more[r] if i is None else i for r, i in zip(rs, ids)]
            out.append(self._whole(text) if ids is None else b"".join(ids))
        return out


@lru_cache(maxsize=1)
def encoder(path: str) -> WordEncoder:
    """One encoder for all tasks of a worker process, so that its words stay known."""
    return WordEncoder(path)


def place(lengths: np.ndarray, size: int, linear: float, quadratic: float) -> list[tuple[int, int, int, int, int]]:
    """Pack documents of the given lengths: ``(document, start, length, sequence, offset)`` per piece."""
    pieces, n_full = [], 0
    for d in np.flatnonzero(lengths >= size):
        for start in range(0, lengths[d] - size + 1, size):
            pieces.append((int(d), start, size, n_full, 0))
            n_full += 1
    rest = lengths % size
    open_ = -(-int(rest.sum()) // size)
    room, cost = np.full(open_, size), np.zeros(open_)

    def put(d: int, start: int, n: int, s: int) -> None:
        pieces.append((d, start, n, n_full + s, size - int(room[s])))
        room[s] -= n
        cost[s] += linear * n + quadratic * n * n

    uncut = []
    for d in np.argsort(-rest, kind="stable"):
        n = int(rest[d])
        if not n:
            break
        s = int(np.where(room >= n, cost, np.inf).argmin())
        if room[s] >= n:
            put(int(d), int(lengths[d]) - n, n, s)
        else:
            uncut.append(int(d))
    for d in uncut:
        start = int(lengths[d] - rest[d])
        while start < lengths[d]:
            s = int(np.where(room > 0, cost, np.inf).argmin())
            n = min(int(lengths[d]) - start, int(room[s]))
            put(d, start, n, s)
            start += n
    return pieces


def pack(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    size: int = 4096,
    id_col: str = "doc_id",
    text_col: str = "text",
    window_tokens: int = 1 << 22,
    linear: float = 1.0,
    quadratic: float = 1.0 / 4096,
    keep_ids: bool = True,
) -> DataFrame:
    """One row per piece: ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset`` and ``ids``.

    Every document is followed by ``end_id``; a null or empty text is that id alone. Each token
    lies in exactly one piece. Rows that share an id are packed as documents of their own, a null
    id stays null, an empty table gives no rows, and other columns are ignored. ``ids`` holds the
    piece's token ids when ``keep_ids`` is set. ``sequence_id`` is unique but not consecutive.
    """
    fields = [("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()), ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64())]
    schema = ", ".join(f"`{n}` long" for n, _ in fields) + (", ids array<int>" if keep_ids else "")
    end = np.asarray([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, first = encoder(tokenizer_path).encode, TaskContext.get().partitionId() << 33
        keys: list[int | None] = []
        codes: list[bytes] = []
        held = 0

        def packed() -> Iterator[pa.RecordBatch]:
            nonlocal first
            lengths = np.asarray([len(c) // WIDTH for c in codes], "i8")
            pieces = sorted(place(lengths, size, linear, quadratic), key=lambda p: (p[3], p[4]))
            for i in range(0, len(pieces), 2_000):
                part = pieces[i : i + 2_000]
                raw = [codes[d][s * WIDTH : (s + n) * WIDTH] for d, s, n, _, _ in part]
                cols = [[keys[p[0]] for p in part], [p[1] for p in part], [p[2] for p in part], [zlib.crc32(r) for r in raw], [int(lengths[p[0]]) for p in part], [first + p[3] for p in part], [p[4] for p in part]]
                arrays, names = [pa.array(c, pa.int64()) for c in cols], [n for n, _ in fields]
                if keep_ids:
                    ends = np.cumsum([0, *cols[2]]).astype("i4")
                    arrays.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(raw), "<i4"))))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(arrays, names=names)
            first += 1 + max(p[3] for p in pieces)

        for batch in batches:
            keys += batch.column(0).to_pylist()
            new = [c + end for c in encode(batch.column(1).to_pylist())]
            codes += new
            held += sum(map(len, new)) // WIDTH
            if held >= window_tokens:
                yield from packed()
                keys, codes, held = [], [], 0
        if codes:
            yield from packed()

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text")).mapInArrow(run, schema)
