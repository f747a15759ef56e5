"""Mix document sources to target weights with a low-discrepancy schedule.

Every source is a stream of words: its documents in shuffled order, started
again when they run out. The stream is cut into blocks of equal length. A
schedule of slots says which source supplies each block of the mix: slot ``i``
takes the golden-ratio point ``frac((i + 1) * phi)``, and the source whose
interval of the cumulative target shares holds that point serves it. These
points fill the unit interval evenly at every length, so each prefix of the mix
is close to the target shares. The n-th slot of a source gets the source's
n-th block.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickflow.llm.common import WORD, settled, table, with_running_total, word_count

GOLDEN = (math.sqrt(5) - 1) / 2
#: Words in one block of the mix.
BLOCK_WORDS = 1024
#: Most times that a source may be repeated.
MAX_REPEATS = 3
#: Rows of one source or of the schedule that one task orders.
CHUNK_ROWS = 50_000
#: Cells of the unit interval in which points meet the sources' shares.
CELLS = 4096


def source_targets(
    sources: DataFrame, total: int, weights: Sequence[float], max_repeats: float = MAX_REPEATS
) -> DataFrame:
    """Add ``target`` to one row per source with its ``source_size`` and ``place``.

    ``total`` words are shared by weight, ``weights`` repeating over the places.
    A source takes at most ``max_repeats`` times its size; what it cannot take
    is shared among the others by weight. In order of the ratio between limit
    and weight the full sources come first: the level that the remaining words
    reach per weight rises while sources fill up and falls afterwards, so its peak
    is the level of the rest. One row per source passes through one task.
    """
    ratio = Window.orderBy(F.col("_limit") / F.col("_weight"), "place")
    before, rest = ratio.rowsBetween(Window.unboundedPreceding, -1), ratio.rowsBetween(0, Window.unboundedFollowing)
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.col("place") % len(weights) + 1).cast("int"))
    level = (F.lit(float(total)) - F.coalesce(F.sum("_limit").over(before), F.lit(0.0))) / F.sum("_weight").over(rest)
    return (
        sources.withColumn("_weight", weight)
        .withColumn("_limit", F.col("source_size") * float(max_repeats))
        .withColumn("_level", F.max(level).over(Window.partitionBy()))
        .withColumn("target", F.least(F.col("_limit"), F.col("_level") * F.col("_weight")))
        .drop("_weight", "_limit", "_level")
    )


def schedule(sources: DataFrame, block_words: int, cells: int = CELLS, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Slots of the mix: ``slot``, ``place`` of the source, ``block`` of its stream.

    ``sources`` has ``place`` and ``quota``, the words to take. The points can
    leave a source a few blocks short or over: surplus slots go, and missing ones
    follow at the end, so each source gets exactly its blocks.
    """
    spark = sources.sparkSession
    blocks = F.ceil(F.col("quota") / block_words).cast("long")
    shares = sources.filter("quota > 0").select("place", blocks.alias("_blocks"))
    n = shares.agg(F.sum("_blocks")).first()[0] or 0
    upto = F.sum("_blocks").over(Window.orderBy("place"))
    shares = shares.select("place", "_blocks", (upto - F.col("_blocks")).alias("_lo"), upto.alias("_hi"))
    # The cells that a share touches; the join then compares a point with the few shares of its cell only.
    cell = lambda c: F.floor(F.col(c) * cells / max(n, 1))
    listed = shares.withColumn("_cell", F.explode(F.sequence(cell("_lo"), F.least(cell("_hi"), F.lit(cells - 1)))))
    point = (F.col("id") + 1) * F.lit(GOLDEN)
    points = spark.range(n).select(F.col("id").alias("slot"), ((point - F.floor(point)) * n).alias("_at"))
    drawn = (
        points.withColumn("_cell", F.least(F.floor(F.col("_at") * cells / max(n, 1)), F.lit(cells - 1)))
        .join(listed, "_cell")
        .filter("_at >= _lo and _at < _hi")
        .select("slot", "place", "_blocks", F.floor(F.col("slot") / chunk_rows).alias("_chunk"), F.lit(1).alias("_one"))
    )
    ranked = with_running_total(drawn, ["place"], "_chunk", ["slot"], "_one", "block")
    kept = ranked.filter("block < _blocks").select("slot", "place", "block")
    short = (
        shares.join(drawn.groupBy("place").agg(F.count("*").alias("_drawn")), "place", "left")
        .withColumn("_drawn", F.coalesce("_drawn", F.lit(0)))
        .filter("_drawn < _blocks")
        .withColumn("block", F.explode(F.sequence(F.col("_drawn"), F.col("_blocks") - 1)))
        .select((F.lit(n) + F.col("_lo") + F.col("block")).alias("slot"), "place", F.col("block").cast("long"))
    )
    return kept.unionByName(short)


def _numbered(docs: DataFrame, seed: int) -> DataFrame:
    """Add the size of each document, its place in the shuffled order, and a number that tells equal rows apart."""
    return (
        docs.withColumn("size", word_count(F.col("text")))
        .withColumn("_hash", F.xxhash64("doc_id", "source", "size", F.lit(seed)))
        .withColumn("copy", F.row_number().over(Window.partitionBy("doc_id").orderBy("_hash", "source", "size")))
    )


def mix(
    docs: DataFrame,
    weights: Sequence[float],
    block_words: int = BLOCK_WORDS,
    max_repeats: int = MAX_REPEATS,
    seed: int = 17,
    chunk_rows: int = CHUNK_ROWS,
) -> tuple[DataFrame, DataFrame]:
    """Mix ``docs`` (``doc_id``, ``source``, ``text``); return (documents, segments).

    Sources are placed by code point, null last, and weigh ``weights`` in turn.
    Documents: ``doc_id``, ``copy`` (a number among rows with the same id), ``size``, ``source_size``, ``target``, ``taken``. Segments, the mix
    itself: ``slot``, ``doc_id``, ``copy``, ``lap`` (0 for the first use), and
    the words ``[first_word, end_word)`` that the slot takes from the document.

    Null and empty texts have size 0 and are never taken. Rows that repeat a
    ``doc_id`` are separate documents. An empty table gives empty results.
    The same input gives the same mix, whatever the partitions.
    """
    sized = settled(_numbered(docs, seed).select("doc_id", "source", "size", "_hash", "copy"), "mix-sizes")
    placed = (
        sized.groupBy("source")
        .agg(F.sum("size").alias("source_size"), F.count("*").alias("_docs"))
        .withColumn("place", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
    )
    total, most = placed.agg(F.sum("source_size"), F.max("_docs")).first()
    sources = settled(
        source_targets(placed, total or 0, weights, max_repeats).withColumn(
            "quota", F.least(F.round("target").cast("long"), F.col("source_size") * max_repeats)
        ),
        "mix-sources",
    )
    bits = max(0, math.ceil(math.log2(max(most or 1, 1) / chunk_rows)))
    chunk = F.shiftrightunsigned("_hash", 64 - bits) if bits else F.lit(0).cast("long")
    streams = with_running_total(
        sized.join(sources, sized.source.eqNullSafe(sources.source)).drop("source").withColumn("_chunk", chunk),
        ["place"], "_chunk", ["_hash", "doc_id", "copy"], "size", "_start",
    )
    uses = (
        streams.filter("size > 0 and quota > 0")
        .withColumn("lap", F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1))))
        .withColumn("_from", F.col("lap") * F.col("source_size") + F.col("_start"))
        .withColumn("_to", F.least(F.col("_from") + F.col("size"), F.col("quota")))
        .filter("_from < _to")
    )
    cut = uses.withColumn(
        "block", F.explode(F.sequence(F.floor(F.col("_from") / block_words), F.floor((F.col("_to") - 1) / block_words)))
    )
    segments = cut.join(schedule(sources, block_words, chunk_rows=chunk_rows), ["place", "block"]).select(
        "slot",
        "doc_id",
        "copy",
        "lap",
        (F.greatest(F.col("_from"), F.col("block") * block_words) - F.col("_from")).alias("first_word"),
        (F.least(F.col("_to"), (F.col("block") + 1) * block_words) - F.col("_from")).alias("end_word"),
    )
    taken = segments.groupBy(F.col("copy").alias("_copy"), F.col("doc_id").alias("_id")).agg(
        F.sum(F.col("end_word") - F.col("first_word")).alias("taken")
    )
    same = (F.col("copy") == F.col("_copy")) & F.col("doc_id").eqNullSafe(F.col("_id"))
    documents = streams.join(taken, same, "left").select(
        "doc_id", "copy", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")
    )
    return documents, segments


def mixed_texts(docs: DataFrame, weights: Sequence[float], seed: int = 17) -> DataFrame:
    """The documents of a mix, one row per use, with all columns of ``docs`` and ``lap`` and ``slot``.

    ``slot`` is the first slot that takes words from this use; sorted by it, rows
    are in the order of the mix. A text that a target cuts short holds only the
    words that are taken, joined by spaces. Columns of ``docs`` called ``lap`` or
    ``slot`` are replaced.
    """
    _, segments = mix(docs, weights, seed=seed)
    uses = segments.groupBy("doc_id", "copy", "lap").agg(F.min("slot").alias("slot"), F.max("end_word").alias("end_word"))
    key = F.struct("doc_id", "copy")
    # The other columns travel as one, so that their names cannot clash.
    others = [c for c in docs.columns if c not in ("text", "lap", "slot")]
    row = F.struct(*(F.col(f"`{c}`") for c in others)).alias("_row")
    numbered = _numbered(docs.select("doc_id", "source", "text", row), seed).withColumn("_key", key)
    words = F.slice(F.regexp_extract_all("text", F.lit(WORD), F.lit(0)), F.lit(1), F.col("end_word").cast("int"))
    text = F.when(F.col("end_word") < F.col("size"), F.array_join(words, " ")).otherwise(F.col("text"))
    used = numbered.join(uses.select(key.alias("_key"), "lap", "slot", "end_word"), "_key").withColumn("text", text)
    columns = (F.col("text") if c == "text" else F.col("_row")[c].alias(c) for c in docs.columns if c == "text" or c in others)
    return used.select(*columns, "lap", "slot")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all documents with sources weighing 5, 2 and 1 in turn; words taken from each document."""
    documents, _ = mix(table(spark, folder, "documents"), weights=(5, 2, 1))
    return documents.select("doc_id", "size", "source_size", "target", "taken")
