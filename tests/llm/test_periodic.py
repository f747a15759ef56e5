"""Periodic runs against a plain search of every period."""

from __future__ import annotations

import hashlib
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickflow.llm import periodic


def plain_runs(words):
    """All runs, by comparing each word with the one a period further on, for every period."""
    found = {}
    for q in range(1, len(words) // 3 + 1):
        start = 0
        for i in range(len(words) - q + 1):
            if i == len(words) - q or words[i] != words[i + q]:
                if i + q - start >= max(24, 3 * q):
                    found.setdefault((start, i + q - start), q)
                start = i + 1
    return sorted((start, length, q) for (start, length), q in found.items())


def plain_row(text):
    words = (text or "").encode().split()
    runs = plain_runs(words)
    gone = {i for start, length, q in runs for i in range(start + q, start + length)}
    kept = b" ".join(w for i, w in enumerate(words) if i not in gone)
    top = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2]), default=(None,) * 3)
    listed = "".join(f"{a},{b},{c}\n" for a, b, c in runs)
    exponent = top[0] is not None and 1000 * top[1] // top[2]
    digests = [hashlib.sha256(x).hexdigest() for x in (listed.encode(), kept)]
    return (len(runs), *top, exponent if runs else None, *digests)


def repeated(words, period, times, extra=0):
    return words + (period * (times + 1))[: len(period) * times + extra]


LETTERS = [f"w{i}" for i in range(500)]
TEXTS = [
    None,
    "",
    "a " * 23,
    "a " * 24,
    "a " * 5000,
    "a b " * 12 + "a",
    " ".join(repeated(LETTERS[:7], LETTERS[10:18], 3)),
    " ".join(repeated(LETTERS[:7], LETTERS[10:19], 2, 8)),
    " ".join(repeated(LETTERS[:100], LETTERS[100:400], 3, 1) + LETTERS),
    " ".join(repeated([], ["a"] * 30 + ["b"], 40)),
    " ".join(repeated(["x"], repeated([], ["a", "b"], 15) + ["c"], 5, 3)),
    "é　é ü\t" * 30 + "\x1c end",
    "no repetition in this short text",
    "a " * 24,
]


def test_rows_equal_the_plain_search(spark):
    docs = [(i, text, "x", 1) for i, text in enumerate(TEXTS)]
    found = periodic.run_digests(periodic.collapsed(spark.createDataFrame(docs, "doc_id long, text string, kept string, runs int")))
    assert sorted(map(tuple, found.collect())) == [(i, *plain_row(text)) for i, text in enumerate(TEXTS)]


def test_null_ids_and_empty_tables(spark):
    schema = "doc_id long, text string"
    assert periodic.collapsed(spark.createDataFrame([], schema)).count() == 0
    row = periodic.collapsed(spark.createDataFrame([(None, "b  c")], schema)).first()
    assert (row.doc_id, row.runs, row.kept) == (None, [], "b c")


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.lists(
            st.tuples(st.lists(st.sampled_from("abcd"), min_size=1, max_size=40), st.integers(1, 9), st.integers(0, 30)),
            max_size=4,
        ),
        min_size=1,
        max_size=3,
    )
)
def test_every_run_is_found(texts):
    texts = [[w for part, times, extra in text for w in repeated([], part, times, extra % len(part))] for text in texts]
    words, expected, at = [1000], [], 1
    for i, text in enumerate(texts):
        expected += [(at + start, at + start + length, q) for start, length, q in plain_runs(text)]
        words += [*map(ord, text), 1001 + i]
        at += len(text) + 1
    found = periodic.runs(np.array(words), max(map(len, texts)))
    assert list(zip(*(x.tolist() for x in found))) == expected


@pytest.mark.parametrize("size", [8, 64, 1024])
def test_zero_differences_are_the_occurrences(size):
    rng = np.random.default_rng(size)
    windows = rng.integers(0, 2**31 - 2**28, (5, 2 * size)).astype(np.uint64)
    places = [0, 1, size // 2, size - 1, size]
    blocks = np.stack([row[p : p + size] for row, p in zip(windows, places)])
    row, place = np.nonzero(periodic.zero_differences(blocks, windows))
    assert (row.tolist(), place.tolist()) == ([0, 1, 2, 3, 4], places)
