"""Count the tokens of documents, encoding each text once in the life of a cache.

A cache is a folder of Parquet files with one row for each text and tokenizer
version: the digest of the text and its number of tokens. Counts of texts that
it has are joined; only the others are encoded, each distinct text once, and
appended. Every append is a folder of its own, so jobs may share a cache, and
what a job has written when it fails stays of use.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.common import settled, table
from clickflow.llm.vocabularies import TokenizerFile, encoder, in_shares
from clickflow.session import run_dir, ship_package

#: Tokens that the context of a model holds.
CONTEXT_TOKENS = 1024
#: Bytes of text encoded at once.
SHARE_BYTES = 2_000_000
COUNTS = "digest binary, n_tokens long"


def _stored(spark: SparkSession, folder: str) -> DataFrame:
    """The counts in one version's folder. Jobs that ran side by side may have counted a text twice."""
    try:
        rows = spark.read.schema(COUNTS).option("recursiveFileLookup", "true").parquet(folder)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], COUNTS)
    return rows.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))


def count_tokens(docs: DataFrame, tokenizer: TokenizerFile, cache: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of each row of ``docs``.

    A null text counts as an empty one, which has no tokens. Rows may repeat
    and ids may be null; each row gets its count. Other columns are not read.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = f"{cache.rstrip('/')}/version={tokenizer.version()}"
    text = F.coalesce("text", F.lit(""))
    hashed = docs.select("doc_id", text.alias("text"), F.unhex(F.sha2(text, 256)).alias("digest"))
    keys = settled(hashed.select("doc_id", "digest", F.octet_length("text").cast("long").alias("n_bytes")), "text-digests")

    # One document stands for all copies of its text, so a text with many copies does not gather them anywhere.
    wanted = keys.groupBy("digest").agg(F.min("doc_id").alias("keeper"))
    looked_up = settled(wanted.join(_stored(spark, folder), "digest", "left"), "stored-token-counts")
    missing = looked_up.filter("n_tokens IS NULL").select(F.col("digest").alias("_digest"), "keeper")
    texts = hashed.join(
        missing, (F.col("digest") == F.col("_digest")) & F.col("doc_id").eqNullSafe(F.col("keeper")), "left_semi"
    )

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = encoder(tokenizer)
        for rows in in_shares(batches, "text", SHARE_BYTES):
            counts = [len(ids) // 4 for ids in known.ids(rows.column("text").to_pylist())]
            yield pa.record_batch([rows.column("digest"), pa.array(counts, pa.int64())], names=["digest", "n_tokens"])

    added = f"{folder}/added={uuid.uuid4().hex}"
    counted = texts.select("digest", "text").mapInArrow(encoded, COUNTS)
    # Repeated rows of one document are encoded each, but stored once.
    counted.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens")).write.parquet(added)
    counts = looked_up.filter("n_tokens IS NOT NULL").select("digest", "n_tokens")
    return keys.join(counts.unionByName(spark.read.schema(COUNTS).parquet(added)), "digest").select(
        "doc_id", "n_bytes", "n_tokens"
    )


def document_tokens(
    spark: SparkSession, folder: str, cache: str | None = None, tokenizer: str = "byte_bpe_50k.json"
) -> DataFrame:
    """Token counts of all documents, and whether they exceed a model's context.

    ``cache`` keeps the counts for later runs; without it they go to a new
    folder and every distinct text is encoded.
    """
    counts = count_tokens(
        table(spark, folder, "documents"), TokenizerFile.read(tokenizer), cache or run_dir(spark, "token-counts")
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)
