"""Turn raw documents into a training mix: filter, de-duplicate, decontaminate and weigh them.

Each stage takes all documents that the one before it kept, and is written
before the next one starts. All but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm import decontaminate, jaccard, mixing, passages, toxicity
from clickflow.llm.common import settled, table

#: Weights of the sources in order of their names, repeating.
SOURCE_WEIGHTS = (5, 2, 1)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a lexicon learned from the labelled ones calls toxic."""
    lexicon = toxicity.learn(toxicity.sample(docs, table(spark, sf_dir, "labels")).persist())
    return toxicity.without_toxic(docs, lexicon)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group linked by a similarity of 0.8 over five-word shingles, keep the document with the smallest id."""
    groups = jaccard.near_duplicates(docs, words=5, percent=80)
    copies = groups.filter(~F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("_id"))
    return docs.join(copies, docs.doc_id.eqNullSafe(copies._id), "left_anti")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 13 words and more that an earlier document has; drop documents of which nothing is left."""
    left = passages.without_repeats(docs).filter("n_removed = 0 or n_removed < n_words")
    length = F.when(F.col("n_removed") > 0, F.length("kept").cast("long")).otherwise(F.col("others.n_chars"))
    values = {"doc_id": F.col("doc_id"), "text": F.col("kept"), "n_chars": length}
    return left.select(*(values.get(c, F.col(f"others.`{c}`")).alias(c) for c in docs.columns))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item, also a slightly changed one."""
    found = decontaminate.overlaps(docs, table(spark, sf_dir, "benchmark")).select(F.col("doc_id").alias("_id")).distinct()
    return docs.join(found, docs.doc_id.eqNullSafe(found._id), "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source in proportion to its weight; one row per use of a document, ``slot`` giving the order."""
    return mixing.mixed_texts(docs, SOURCE_WEIGHTS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; return the mix."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = settled(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
