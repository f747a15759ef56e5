"""Word counts over plain text lines (the ``word_lines`` table).

Tokens come from :func:`clickflow.functions.text.tokenize`: a split on single
U+0020 spaces with no case folding or normalization.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.functions.text import tokenize
from clickflow.operators import prefix
from clickflow.operators.running import keyed
from clickflow.sources.tables import read_table

TOKENS_SQL = """
CASE WHEN line = '' THEN ['']
     WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
     ELSE string_split(rtrim(line, ' '), ' ') END
"""


def word_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "word_lines")


def text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Plain text files as one string column ``value``, one row per line."""
    return spark.read.text(path)


def token_occurrences(lines: DataFrame, line: str = "line") -> DataFrame:
    """One row per token occurrence with its 1-based position in the line."""
    return lines.select(
        "line_id", F.posexplode(tokenize(line)).alias("pos", "word")
    ).select("line_id", (F.col("pos") + 1).cast("int").alias("pos"), "word")


TOKENIZE_LINES_SQL = f"SELECT line_id, {TOKENS_SQL} AS tokens FROM word_lines"


def tokenize_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Each line's tokens, in order."""
    return word_lines(spark, folder).select("line_id", tokenize("line").alias("tokens"))


def count_words(lines: DataFrame, line: str = "line") -> DataFrame:
    """Occurrences per distinct token; a partial aggregation before the shuffle."""
    return (
        lines.select(F.explode(tokenize(line)).alias("word"))
        .groupBy("word")
        .agg(F.count(F.lit(1)).alias("count"))
    )


BATCH_WORD_COUNT_SQL = f"""
SELECT word, count(*) AS count FROM (SELECT unnest({TOKENS_SQL}) AS word FROM word_lines) GROUP BY word
"""


def batch_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """How often each token occurs across all lines."""
    return count_words(word_lines(spark, folder))


def word_count_files(spark: SparkSession, path: str) -> DataFrame:
    """The same count straight from text files (one string column per line)."""
    return count_words(text_lines(spark, path), line="value")


BOUNDED_STREAM_WORD_COUNT_SQL = f"""
WITH t AS (SELECT line_id, {TOKENS_SQL} AS tokens FROM word_lines),
o AS (SELECT line_id, CAST(unnest(generate_series(1, len(tokens))) AS INTEGER) AS pos, tokens FROM t)
SELECT line_id, pos, tokens[pos] AS word,
       count(*) OVER (PARTITION BY tokens[pos] ORDER BY line_id, pos
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_count
FROM o
"""


def running_word_count(occurrences: DataFrame) -> DataFrame:
    """After each token occurrence, that token's count so far in (line_id, pos) order.

    Frequent tokens are hot keys; the bucketed scan spreads them over tasks.
    """
    out = keyed(occurrences, [prefix.running_count("running_count")], key="word", order=("line_id", "pos"))
    return out.select("line_id", "pos", "word", "running_count")


def bounded_stream_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Running count per token over all lines in line order."""
    return running_word_count(token_occurrences(word_lines(spark, folder)))


HEAVY_SUPPORT = 0.001

APPROX_WORD_COUNTS_SQL = f"""
WITH c AS (SELECT word, count(*) AS count FROM (SELECT unnest({TOKENS_SQL}) AS word FROM word_lines) GROUP BY word)
SELECT word, CAST(count AS DOUBLE) AS count FROM c WHERE count >= {HEAVY_SUPPORT} * (SELECT sum(count) FROM c)
"""


def approx_word_counts(spark: SparkSession, folder: str, support: float = HEAVY_SUPPORT) -> DataFrame:
    """Tokens making up at least ``support`` of all tokens, with their counts.

    A first pass finds candidates with a frequent-items sketch, whose size
    depends on ``support`` only, and a second pass counts just those, so memory
    does not grow with the number of distinct tokens. The sketch misjudges a
    token by at most 3.5 / ``tracked`` of all tokens, a tenth of ``support``. So
    no frequent token is missed, and fewer than ``most`` can look frequent.
    The sketch tracks up to a million tokens: enough for a ``support`` of 0.00007.
    """
    most, tracked = math.ceil(2 / support), 2 ** math.ceil(math.log2(35 / support))
    words = word_lines(spark, folder).select(F.explode(tokenize("line")).alias("word"))
    sketch = words.agg(F.expr(f"approx_top_k(word, {most}, {tracked})").alias("top"), F.count("word").alias("total"))
    likely = sketch.select(F.explode("top.item").alias("word"), "total")
    counts = words.join(F.broadcast(likely), "word").groupBy("word", "total").agg(F.count(F.lit(1)).alias("count"))
    return counts.where(F.col("count") >= F.col("total") * F.lit(support)).select(
        "word", F.col("count").cast("double").alias("count")
    )
