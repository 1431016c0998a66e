"""Credentials in texts. All credentials here are made up for the test."""

import re
import string
import time

import numpy as np
import pytest

from tidings.llm import secrets
from tidings.llm.common import prepare

DRAW = np.random.default_rng(12)


def key(n: int) -> str:
    return "".join(DRAW.choice(list(string.ascii_letters + string.digits), n))


@pytest.fixture(scope="module")
def formats():
    words = "extraordinary circumstances international government representatives understanding development responsibility".split()
    return secrets.Formats({0: [key(40) for _ in range(200)], 1: [], 2: [], -1: words * 20}, 0.7)


def test_short_keys_are_scored_and_words_are_not(formats):
    found = lambda value: [v for _, _, v in secrets.other_runs(f"see {value}, there", []) if formats.match(v)]
    for value in ("kXr2mPqT7Zta", "Wt7HqbfKs3Qe", "Rk4vBnX2ja", key(30)):
        assert found(value) == [value]
    for value in ("international", "chapter12", "covid2019", "iPhone12", "YouTubeVideo", "McDonalds", "20-year-old", "aB3"):
        assert found(value) == []


def test_patterns_equal_a_plain_search():
    parts = ["token", "API_KEY", "apikey", "Secret", '"', "'", " ", "  ", ":", "=", "abcdefgh", "abc", "AKIA", "Z9" * 6, "0f" * 16, "é", "\n", "password=", "-/+."]
    for _ in range(3_000):
        text = "".join(DRAW.choice(parts, 12))
        expected = [(m.start(), 0, m.end()) for m in re.finditer(r"(?ai)(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([a-z0-9+/_.=-]+)", text) if len(m[1]) >= 8]
        expected += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
        expected += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
        assert [s[:3] for s in secrets.base_spans(text)] == sorted(expected)


def test_runs_overlap_no_pattern():
    spans = sorted((int(a), int(a + n)) for a, n in zip(DRAW.integers(0, 500, 60), DRAW.integers(1, 9, 60)))
    free = secrets.outside(spans)
    for start in range(510):
        for end in (start + 1, start + 8):
            assert free(start, end) == all(end <= a or start >= b for a, b in spans)


@pytest.mark.parametrize("part", ["token = 9f3bA7c2Qe1kXm2mPqRaBxd ", "kXm2mPqRaBxdWt7Hq9f3bAscQe ", "aB", "a1-"])
def test_long_texts_take_linear_time(formats, part):
    start = time.perf_counter()
    text = secrets.redact(part * (2_000_000 // len(part)), formats)
    assert "mPqRaBxd" not in text and time.perf_counter() - start < 20


def test_tables_with_odd_rows(spark):
    prepare(spark)
    rows = [(1, "password=longenough1", "x", "x"), (1, "password=longenough1", "x", "x"), (None, None, "x", "x"), (2, "", "x", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, base string, spans string")
    found = secrets.span_digest(secrets.scan_secrets(docs)).collect()
    assert sorted((r["doc_id"] or 0, r["spans"]) for r in found) == [(0, ""), (1, "assign:0:20"), (1, "assign:0:20"), (2, "")]
    assert secrets.scan_secrets(docs.limit(0)).count() == 0
