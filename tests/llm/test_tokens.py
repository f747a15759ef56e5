"""Token counts: the same as the tokenizer's own, and texts in the cache are not encoded again."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickflow.llm import tokens
from clickflow.llm.vocabularies import Encoder, TokenizerFile

TEXTS = [
    "one two  three\n\n  four",
    "",
    None,
    "one two  three\n\n  four",
    "mixed　 spaces\x1c here  and\t there ",
    "<|endoftext|> in the middle<|endoftext|> of a text",
    "naïve 数据处理 🦊 don't 1234567",
    "word " * 3000,
    " ",
]


@pytest.fixture(scope="module")
def by_library():
    """Counts as the library itself gives them for whole texts."""
    import os

    from tokenizers import Tokenizer

    model = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return lambda text: len(model.encode(text or "", add_special_tokens=False).ids)


def counted(spark, rows, cache, name="byte_bpe_50k.json"):
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest int, n_tokens string")
    return tokens.count_tokens(docs, TokenizerFile.read(name), cache)


def test_counts_equal_those_of_whole_texts(spark, tmp_path, by_library):
    rows = [(i, text, 0, "x") for i, text in enumerate(TEXTS)] + [(None, "a row without an id", 0, ""), (3, TEXTS[0], 0, "")]
    found = counted(spark, rows, str(tmp_path)).collect()
    expected = [(i, len((text or "").encode()), by_library(text)) for i, text, *_ in rows]
    key = lambda row: tuple((x is not None, x or 0) for x in row)
    assert sorted(map(tuple, found), key=key) == sorted(expected, key=key)


def test_only_texts_that_the_cache_lacks_are_added(spark, tmp_path):
    counted(spark, [(1, "first text", 0, ""), (2, "first text", 0, "")], str(tmp_path)).collect()
    # A false count for a text that is not new shows that the cache is used.
    folder = f"{tmp_path}/version={TokenizerFile.read('byte_bpe_50k.json').version()}"
    told = [(hashlib.sha256(b"second text").digest(), 77)]
    spark.createDataFrame(told, tokens.COUNTS).write.parquet(f"{folder}/added=by-hand")
    found = counted(spark, [(1, "first text", 0, ""), (5, "second text", 0, ""), (6, "third", 0, "")], str(tmp_path))
    assert dict(found.select("doc_id", "n_tokens").collect()) == {1: 2, 5: 77, 6: 1}
    assert spark.read.option("recursiveFileLookup", "true").parquet(folder).count() == 3


def test_another_tokenizer_has_counts_of_its_own(spark, tmp_path):
    rows = [(1, "unbelievable tokenization", 0, "")]
    counted(spark, rows, str(tmp_path)).collect()
    other = counted(spark, rows, str(tmp_path), "piece_bpe_32k.model").first().n_tokens
    assert other == len(Encoder(TokenizerFile.read("piece_bpe_32k.model")).encode([rows[0][1]])[0])
    assert len(list(tmp_path.glob("version=*"))) == 2


def test_an_empty_table_has_no_counts(spark, tmp_path):
    assert counted(spark, [], str(tmp_path)).count() == 0


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "piece_bpe_32k.model", "word_bpe_49k.json"])
def test_stretches_encode_like_whole_texts(name):
    encoder = Encoder(TokenizerFile.read(name))
    texts = [t or "" for t in TEXTS] + [a + b + c for a in "a.\n 　\x1c" for b in " \n\t　" for c in ("  b", " b", "\n b")]
    texts += ["  ", " a", "a ", " a b", "a b ", " a  b "]
    assert [np.frombuffer(ids, np.int32).tolist() for ids in encoder.ids(texts)] == encoder.encode(texts)


def test_document_tokens_flags_long_texts(spark, small_dir, tmp_path):
    found = tokens.document_tokens(spark, small_dir, str(tmp_path))
    assert found.filter((F.col("n_tokens") > 1024) != F.col("over_limit")).count() == 0
    assert found.count() == spark.read.parquet(f"{small_dir}/documents.parquet").count()
