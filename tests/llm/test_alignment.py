"""Token alignment against a plain version that looks at every byte and every pair of tokens."""

from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickflow.llm import alignment
from clickflow.llm.vocabularies import TokenizerFile, encoder

TEXTS = [
    "Tokenizers disagree about unbelievable words, don't they?",
    "数据处理引擎 🦊🦊 naïve café",
    "  leading and trailing   spaces  ",
    "tabs\tand\n\nlines\r\n",
    "",
    None,
    "holds ▁ a sign that stands for a space",
    "<s> and <|endoftext|> are plain </s> text <0x41>",
    "a",
    " ",
    "Tokenizers disagree about unbelievable words, don't they?",
    "\u0000 nul and \u0007 bell",
    "long " * 2000 + "x" * 3000,
]


def tokens_of(file, text, lead):
    known = encoder(file)
    table = alignment.token_bytes(known, file.library).to_pylist()
    return [(i, table[i]) for i in known.encode([lead + text])[0]]


def spans(tokens):
    end, found = 0, []
    for i, data in tokens:
        found.append((i, end, end := end + len(data)))
    return found


def plain_version(texts, a, b):
    """Per text: tokens of both sides, groups and links, by comparing all tokens with each other."""
    found = []
    for text in texts:
        left, right = (tokens_of(a, text, " "), tokens_of(b, text, "")) if text else ([], [])
        whole = b" " + (text or "").encode()
        if any(b"".join(data for _, data in side) != whole for side in (left, right)):
            left, right = [], []
        left, right = spans(left), spans(right)
        cuts = sorted({e for *_, e in left} & {e for *_, e in right})
        groups = []
        for start, end in zip([0, *cuts], cuts):
            sides = [",".join(str(i) for i, s, e in side if start <= s and e <= end) for side in (left, right)]
            groups.append("|".join(sides))
        links = [(i, j) for i, s, e in left for j, t, f in right if s < f and t < e]
        found.append((len(left), len(right), ";".join(groups), len(groups), links))
    documents = Counter(pair for *_, links in found for pair in set(links))
    most = Counter()
    for (i, _), n in documents.items():
        most[i] = max(most[i], n)
    return [
        (n_a, n_b, n_groups, len(links), sum(documents[p] == most[p[0]] for p in links), sum(documents[p] for p in links),
         hashlib.sha256(groups.encode()).hexdigest() if n_a else "")
        for n_a, n_b, groups, n_groups, links in found
    ]


@pytest.fixture(scope="module")
def files():
    return [TokenizerFile.read(name, plain=True) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]


@pytest.mark.parametrize("part_bytes", [100, 10_000_000])
def test_alignment_equals_the_plain_version(spark, tmp_path, files, monkeypatch, part_bytes):
    monkeypatch.setattr(alignment.aligned, "__defaults__", (part_bytes,))
    rows = [(i, text, "x", 0) for i, text in enumerate(TEXTS)]
    spark.createDataFrame(rows, "doc_id long, text string, part string, links int").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    found = sorted(map(tuple, alignment.aligned_documents(spark, str(tmp_path)).collect()))
    assert found == [(i, *rest) for i, rest in enumerate(plain_version(TEXTS, *files))]


def test_groups_hold_the_ids_in_order(spark, files):
    docs = spark.createDataFrame([(None, "unbelievable words"), (2, "")], "doc_id long, text string")
    first, second = alignment.aligned(docs, *files).orderBy("doc_id").collect()
    sides = [[side.split(",") for side in group.split("|")] for group in first.groups.split(";")]
    assert [int(i) for a, _ in sides for i in a] == [i for i, _ in tokens_of(files[0], "unbelievable words", " ")]
    assert [int(i) for _, b in sides for i in b] == [i for i, _ in tokens_of(files[1], "unbelievable words", "")]
    assert (second.n_a, second.groups) == (0, "")


def test_an_empty_table_has_no_alignment(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert alignment.aligned_documents(spark, str(tmp_path)).count() == 0


@settings(max_examples=200, deadline=None)
@given(st.lists(st.tuples(st.sets(st.integers(1, 60)), st.sets(st.integers(1, 60)), st.integers(61, 70)), max_size=5))
def test_cuts_are_the_ends_that_both_sides_share(texts):
    a_ends, b_ends, expected, bounds, start = [], [], [], [0], 0
    for a, b, size in texts:
        a, b = sorted(a | {size}), sorted(b | {size})
        expected += [len(a_ends) + i for i, end in enumerate(a) if end in b]
        a_ends, b_ends = a_ends + [start + e for e in a], b_ends + [start + e for e in b]
        bounds.append(len(a_ends))
        start += size
    bounds = np.array(bounds)
    cuts, met = alignment.shared_cuts(np.array(a_ends, int), np.array(b_ends, int), bounds[:-1], bounds[1:])
    assert cuts.tolist() == expected
    assert [a_ends[i] for i in cuts] == [b_ends[i] for i in met]
