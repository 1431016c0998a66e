"""Token archives: exact round trips, reading from checkpoints, damage."""

import os
import zlib

import numpy as np
import pytest

from tidings.llm import token_archive
from tidings.llm.common import prepare


@pytest.fixture(scope="module")
def vocabulary():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return f"{folder}/byte_bpe_50k"


def coded(ids: np.ndarray, **options):
    symbols, frequencies = token_archive.frequency_table(ids)
    block = token_archive.encode_block(np.searchsorted(symbols, ids), frequencies, ids, **options)
    return token_archive.BlockReader(symbols, frequencies), block


@pytest.mark.parametrize("n", [1, 2, 63, 128, 129, 50_001])
def test_blocks_round_trip(n):
    ids = (np.random.default_rng(n).zipf(1.3, n) % 50_000).astype("u4")
    reader, block = coded(ids)
    assert (reader.read(block) == ids).all()


def test_reading_starts_at_checkpoints_and_notices_damage():
    ids = (np.random.default_rng(0).zipf(1.3, 60_000) % 5_000).astype("u4")
    reader, block = coded(ids, lanes=16)
    assert len(block["checksums"]) == 15
    assert (reader.read(block, 5_000, 13_001) == ids[5_000:13_001]).all()
    words = bytearray(block["words"])
    words[4 * block["positions"][10] + 1] ^= 1
    damaged = block | {"words": bytes(words)}
    assert (reader.read(damaged, 0, 30_000) == ids[:30_000]).all()
    with pytest.raises(ValueError, match="checksum"):
        reader.read(damaged)


def test_size_is_close_to_the_entropy():
    ids = (np.random.default_rng(0).zipf(1.3, 1 << 18) % 5_000).astype("u4")
    share = np.unique(ids, return_counts=True)[1] / len(ids)
    _, block = coded(ids, lanes=512)
    assert len(block["words"]) + len(block["states"]) < 1.05 * len(ids) * -(share * np.log2(share)).sum() / 8


def test_archive_keeps_every_document(spark, workdir, vocabulary):
    from tokenizers import Tokenizer

    prepare(spark)
    tokenizer = Tokenizer.from_file(f"{vocabulary}.json")
    texts = [None, "", "   ", "Don't stop, twelve ² times\n\n", "a<|endoftext|>b", "x" * 20_000, " ".join(f"word{i % 700}" for i in range(9_000)), "é中文\U0001f642", "same", "same"]
    rows = [(7 * i % 10, t, "x", 1, "x") for i, t in enumerate(texts)] + [(None, "no id", "x", 1, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, part string, start long, ids string").repartition(3)
    token_archive.write_tokens(docs, f"{workdir}/tokens", vocabulary, end_id=0, block_tokens=1_000, group_tokens=5_000)
    found = {r["doc_id"]: r for r in token_archive.read_tokens(spark, f"{workdir}/tokens").collect()}
    start = 0
    for doc_id, text, *_ in sorted(rows, key=lambda r: -1 if r[0] is None else r[0]):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert found[doc_id]["ids"] == ids
        assert (found[doc_id]["start"], found[doc_id]["n_tokens"], found[doc_id]["ids_crc32"]) == (start, len(ids), zlib.crc32(np.asarray(ids, "<u4").tobytes()))
        start += len(ids)
    token_archive.write_tokens(docs.limit(0), f"{workdir}/none", vocabulary, end_id=0)
    assert token_archive.read_tokens(spark, f"{workdir}/none").count() == 0
