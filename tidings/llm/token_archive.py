"""Token ids of a corpus in compact files: static range asymmetric numeral coding.

Documents are sorted by id over the tasks. Each task turns its texts into ids and writes them in
groups of a few million tokens. The blocks of a group share one static frequency table and are
coded independently, each by many interleaved coders. Checkpoints inside a block keep the coders'
states, so that readers can start there, and a checksum guards the ids up to the next one.

The files are Parquet with one row per group: its commit protocol makes repeated and speculative
tasks harmless and works on every store that Spark writes to.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Frequencies of a table sum up to 2 ** BITS; coder states stay within 2 ** 31 and 2 ** 63.
BITS = 20
LOW = np.uint64(1 << 31)
WORD, MASK = np.uint64(32), np.uint64((1 << BITS) - 1)
SHIFT, FULL = np.uint64(BITS), np.uint64(63 - BITS)

#: How byte-level BPE splits a text into words, as published with the vocabulary.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

BLOCK = "struct<n_tokens: int, lanes: int, words: binary, states: binary, positions: array<int>, checksums: array<long>>"
GROUP = f"part int, part_start long, doc_ids array<long>, doc_tokens array<int>, symbols array<int>, frequencies array<int>, blocks array<{BLOCK}>"


class ByteEncoder:
    """Token ids of whole texts by a byte-level BPE vocabulary, ``<path>.json`` with the same ranks in ``<path>.tiktoken``.

    Both libraries give the same ids; the one for ranks is six times as fast. Texts that hold special
    tokens, or runs without a break that its splitting is slow on, go through the other.
    """

    LONG_RUN = re.compile(r"\S{5000}|\s{5000}")

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(f"{path}.json")
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        with open(f"{path}.tiktoken", "rb") as f:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        self.ranks = tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str | None) -> list[int]:
        text = text or ""
        if any(s in text for s in self.special) or (len(text) >= 5000 and self.LONG_RUN.search(text)):
            return self.tokenizer.encode(text, add_special_tokens=False).ids
        return self.ranks.encode_ordinary(text)


@lru_cache(maxsize=1)
def encoder(path: str) -> ByteEncoder:
    return ByteEncoder(path)


def frequency_table(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ids and their frequencies, each at least 1, scaled to a sum of ``2 ** BITS``."""
    symbols, counts = np.unique(ids, return_counts=True)
    if len(symbols) > 1 << (BITS - 1):
        raise ValueError(f"{len(symbols)} distinct tokens don't fit a table of 2**{BITS}")
    spare = (1 << BITS) - len(symbols)
    frequencies = 1 + counts * spare // len(ids)
    frequencies[counts.argmax()] += (1 << BITS) - frequencies.sum()
    return symbols, frequencies


def encode_block(codes: np.ndarray, frequencies: np.ndarray, ids: np.ndarray, lanes: int = 2048, steps_between: int = 256) -> dict:
    """One block: ``codes`` are positions of the block's ``ids`` in its table.

    Coder ``i`` takes every ``lanes``-th token from the ``i``-th on. Coding runs backwards, so that decoding runs forwards.
    """
    lanes = max(1, min(lanes, len(codes) // 64))
    f, below = frequencies.astype("u8"), np.concatenate([[0], np.cumsum(frequencies)[:-1]]).astype("u8")
    state, words, n_words, states, positions = np.full(lanes, LOW), [], 0, [], []
    for step in range(-(-len(codes) // lanes) - 1, -1, -1):
        own = codes[step * lanes : (step + 1) * lanes]
        x, share = state[: len(own)], f[own]
        full = x >= share << FULL
        out = x[full]
        words.append(out.astype("<u4")[::-1])
        n_words += len(out)
        x[full] = out >> WORD
        high = x // share
        x[:] = (high << SHIFT) + (x - high * share) + below[own]
        if step % steps_between == 0:
            states.append(state.astype("<u8"))
            positions.append(n_words)
    size = lanes * steps_between
    return {
        "n_tokens": len(codes),
        "lanes": lanes,
        "words": np.concatenate(words)[::-1].tobytes(),
        "states": np.concatenate(states[::-1]).tobytes(),
        "positions": [n_words - p for p in positions[::-1]],
        "checksums": [zlib.crc32(ids[i : i + size].astype("<u4").tobytes()) for i in range(0, len(ids), size)],
    }


class BlockReader:
    """Decodes blocks that share one frequency table."""

    def __init__(self, symbols: np.ndarray, frequencies: np.ndarray):
        self.symbols = np.asarray(symbols, "<u4")
        self.f = np.asarray(frequencies).astype("u8")
        self.below = np.concatenate([[0], np.cumsum(self.f)[:-1]]).astype("u8")
        self.code = np.repeat(np.arange(len(self.f), dtype="i4"), frequencies)

    def read(self, block: dict, start: int = 0, stop: int | None = None, steps_between: int = 256) -> np.ndarray:
        """Ids ``start`` to ``stop`` of a block, decoded from the checkpoint before ``start``."""
        n, lanes = block["n_tokens"], block["lanes"]
        stop, size = n if stop is None else min(stop, n), lanes * steps_between
        states, words = np.frombuffer(block["states"], "<u8").reshape(-1, lanes), np.frombuffer(block["words"], "<u4")
        first, out = start // size, []
        for k in range(first, -(-stop // size)):
            state, at, end = states[k].copy(), block["positions"][k], min(n, (k + 1) * size)
            codes = np.empty(end - k * size, "i4")
            for i in range(0, len(codes), lanes):
                x = state[: len(codes) - i]
                slot = x & MASK
                own = codes[i : i + lanes] = self.code[slot]
                x[:] = self.f[own] * (x >> SHIFT) + slot - self.below[own]
                low = np.flatnonzero(x < LOW)
                x[low] = (x[low] << WORD) | words[at : at + len(low)]
                at += len(low)
            ids = self.symbols[codes]
            if zlib.crc32(ids.tobytes()) != block["checksums"][k]:
                raise ValueError(f"checksum of stretch {k} differs: the file is damaged")
            out.append(ids)
        return np.concatenate(out)[start - first * size : stop - first * size] if out else self.symbols[:0]


def write_tokens(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int, id_col: str = "doc_id", text_col: str = "text", block_tokens: int = 1 << 20, group_tokens: int = 1 << 22) -> None:
    """Write the ids of all documents, each followed by ``end_id``, to ``folder`` in ascending order of ``id_col``.

    A null or empty text is the end id alone. Rows with equal ids are documents of their own next
    to each other, null ids come first, an empty table makes an empty archive, other columns are
    ignored. A task holds one group, and at least one whole document, in memory.
    """
    end = np.asarray([end_id], "<u4")
    target = docs.sparkSession.createDataFrame([], GROUP).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        encode, part, done = encoder(tokenizer_path).encode, TaskContext.get().partitionId(), 0
        keys: list[int | None] = []
        held: list[np.ndarray] = []

        def group() -> pa.RecordBatch:
            ids = np.concatenate(held)
            symbols, frequencies = frequency_table(ids)
            code = np.zeros(int(symbols[-1]) + 1, "i4")
            code[symbols] = np.arange(len(symbols))
            blocks = [encode_block(code[b], frequencies, b) for b in (ids[i : i + block_tokens] for i in range(0, len(ids), block_tokens))]
            row = {"part": part, "part_start": done, "doc_ids": keys, "doc_tokens": list(map(len, held)), "symbols": symbols.tolist(), "frequencies": frequencies.tolist(), "blocks": blocks}
            return pa.RecordBatch.from_pylist([row], schema=to_arrow_schema(target))

        size = 0
        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                keys.append(key)
                held.append(np.concatenate([np.asarray(encode(text.as_py()), "<u4"), end]))
                size += len(held[-1])
                if size >= group_tokens:
                    yield group()
                    done, size, keys, held = done + size, 0, [], []
        if held:
            yield group()

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(run, GROUP).write.option("parquet.block.size", 16 << 20).option("compression", "uncompressed").parquet(folder)


def read_tokens(spark: SparkSession, folder: str, keep_ids: bool = True) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` and ``ids`` of every document, decoded from ``folder``.

    ``start`` counts the ids of all documents before it. Damaged files raise an error.
    """
    groups = spark.read.schema(GROUP).parquet(folder)
    sizes = groups.select("part", F.aggregate("doc_tokens", F.lit(0).cast("long"), lambda a, n: a + n).alias("n")).groupBy("part").agg(F.sum("n").alias("n"))
    # One row per written file, so this side stays small.
    before = sizes.select(F.col("part").alias("of_part"), (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    located = groups.join(F.broadcast(before), F.col("part") == F.col("of_part")).withColumn("part_start", F.col("part_start") + F.col("before"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                get = lambda name: batch.column(name)[i]
                reader = BlockReader(*(get(c).values.to_numpy() for c in ("symbols", "frequencies")))
                ids = np.concatenate([reader.read(b.as_py()) for b in get("blocks").values])
                lengths = get("doc_tokens").values.to_numpy().astype("i8")
                ends = np.cumsum(lengths)
                for d in range(0, len(ends), 1000):
                    stops, sizes = ends[d : d + 1000], lengths[d : d + 1000]
                    sums = [zlib.crc32(ids[e - n : e].tobytes()) for e, n in zip(stops, sizes)]
                    arrays = [get("doc_ids").values[d : d + 1000], pa.array(get("part_start").as_py() + stops - sizes), pa.array(sizes), pa.array(sums, pa.int64())]
                    if keep_ids:
                        base = stops[0] - sizes[0]
                        arrays.append(pa.ListArray.from_arrays(pa.array(np.concatenate([[0], stops - base]).astype("i4")), pa.array(ids[base : stops[-1]].view("<i4"))))
                    yield pa.RecordBatch.from_arrays(arrays, names=["doc_id", "start", "n_tokens", "ids_crc32", "ids"][: len(arrays)])

    return located.select("part_start", "doc_ids", "doc_tokens", "symbols", "frequencies", "blocks").mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<int>" * keep_ids)
