"""Rows that the text operators must take as they say: null ids, few labels, and columns with names of their own."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from clickflow.llm import mixing, passages, suffixes, toxicity, urls

PASSAGE = " ".join(f"word{i}" for i in range(20))


@pytest.mark.parametrize("operator", [passages.without_repeats, suffixes.without_repeats])
@pytest.mark.parametrize("part_bytes", [50, 10**6])
def test_a_null_id_is_the_smallest_however_the_parts_are_cut(spark, operator, part_bytes):
    docs = spark.createDataFrame([(3, PASSAGE), (None, PASSAGE), (-7, "short")], "doc_id long, text string")
    removed = {r.doc_id: r.n_removed for r in operator(docs, part_bytes=part_bytes).collect()}
    assert removed[3] > 0 and removed[None] == removed[-7] == 0


def test_few_labels_are_enough(spark):
    # Made up: no text is left to fit the scores to.
    texts = [(f"{PASSAGE} gronkish", 1, 1), (PASSAGE, 0, 2)] * 3
    lexicon = toxicity.learn(spark.createDataFrame(texts, "text string, toxic int, part int"))
    assert toxicity.scorer(lexicon)(PASSAGE) < 0.5


def test_pages_keep_a_column_called_best(spark):
    rules = spark.createDataFrame([("a.com", "/", "block")], "host string, path string, verdict string")
    pages = spark.createDataFrame([("http://a.com/x", 5)], "url string, best int")
    assert urls.judge(pages, rules).select("best", "verdict").first() == (5, "block")


def test_a_mix_keeps_the_columns_of_its_documents(spark):
    docs = spark.range(40).select(
        F.col("id").alias("doc_id"), F.lit(PASSAGE).alias("text"), (F.col("id") % 2).cast("string").alias("source"),
        (F.col("id") * 10).alias("size"), F.lit("x").alias("slot"), F.lit("y").alias("copy"),
    )
    mixed = mixing.mixed_texts(docs, (1, 1))
    assert mixed.columns == ["doc_id", "text", "source", "size", "copy", "lap", "slot"]
    assert mixed.filter("size = doc_id * 10 AND copy = 'y'").count() == mixed.count() > 0
