"""Find benchmark items inside training documents, also when some of their words were changed.

A seed is a fixed mask over consecutive words; words under a 0 are ignored.
Every place of every text is hashed under each mask. A place of a document and
a place of an item with equal hashes are a hit, and the words around the hit are
compared one by one. :data:`SEEDS` catch each run of 13 words in which any two
differ. Items with fewer words get masks of their own length, of which one misses
every change that is allowed.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.common import constant, table

#: Masks over consecutive words; each starts with two words that count, which a first test looks at.
SEEDS = ("1110111", "111010011")
#: Words that are compared, and the share of them that must be equal.
OVERLAP_WORDS = 13
OVERLAP_SHARE = 0.8
#: Longs in the bit table of item hashes that turns most places away before the join: 256 KB.
SCREEN_LONGS = 1 << 15


def word_hashes(text: Column) -> Column:
    """A hash for each run of letters and digits of a text, in lower case."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    return F.transform(words, lambda w: F.xxhash64(w))


def seed_hash(hashes: Column, place: Column, seed: str) -> Column:
    """The hash of the words at ``place`` that ``seed`` keeps; null where the seed reaches beyond the text."""
    kept = [F.get(hashes, place + i) for i, bit in enumerate(seed) if bit == "1"]
    return F.when(kept[-1].isNotNull(), F.xxhash64(F.lit(int(seed, 2)), *kept))


def whole_seeds(length: int, changes: int) -> list[str]:
    """Masks over all ``length`` words of an item; wherever ``changes`` words differ, one mask ignores them all."""
    groups = changes + 2
    return [
        "".join("0" if i * groups // length in ignored else "1" for i in range(length))
        for ignored in itertools.combinations(range(groups), changes)
    ]


def pair_hash(hashes: Column, place: Column) -> Column:
    """A cheap hash of the two words at ``place``."""
    return F.get(hashes, place).bitwiseXOR(F.shiftleft(F.get(hashes, place + 1), 1))


def _places(hashes: Column) -> Column:
    return F.when(F.size(hashes) > 1, F.sequence(F.lit(0), F.size(hashes) - 2)).otherwise(F.array().cast("array<int>"))


def _long(code: Column) -> Column:
    """The long of the screen that holds the bit of a code."""
    return F.shiftrightunsigned(code, 6).bitwiseAND(F.lit(SCREEN_LONGS - 1)).cast("int")


def _bit(code: Column) -> Column:
    """The bit of a code within its long."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), code.bitwiseAND(F.lit(63)).cast("int"))


def _screen(codes: DataFrame) -> DataFrame:
    """One row: a bit table of fixed size with a bit for every ``code``, as an array of longs."""
    longs = codes.groupBy(_long(F.col("code")).alias("_long")).agg(F.bit_or(_bit(F.col("code"))).alias("_bits"))
    filled = codes.sparkSession.range(SCREEN_LONGS).join(longs, F.col("id") == F.col("_long"), "left")
    entry = F.struct("id", F.coalesce("_bits", F.lit(0).cast("long")).alias("bits"))
    return filled.agg(F.transform(F.array_sort(F.collect_list(entry)), lambda x: x["bits"]))


def _around(hashes: Column, place: Column, margin: int, span: int) -> Column:
    """Words from ``margin`` before a place to ``margin`` after its seed; null beyond the text."""
    return F.transform(F.sequence(place - margin, place + span + margin - 1), lambda i: F.when(i >= 0, F.get(hashes, i)))


def _whole_items(docs: DataFrame, items: DataFrame, lengths: Sequence[int], share: float) -> DataFrame:
    """Places of documents where a whole item of one of these few ``lengths`` stands, ``share`` of its words equal.

    Both inputs have their words as ``hashes``.
    """
    hashes = F.col("hashes")
    needed = {n: math.ceil(n * share) for n in lengths}
    seeds = [(n, seed) for n in lengths for seed in whole_seeds(n, n - needed[n])]
    start = F.lit(0)
    codes = F.array(*(F.when(F.size(hashes) == n, seed_hash(hashes, start, seed)) for n, seed in seeds))
    known = items.select("item_id", hashes.alias("item_words"), F.explode(F.array_compact(codes)).alias("code"))
    with constant(_screen(known.select("code"))) as screen:
        test = lambda code: F.get(screen, _long(code)).bitwiseAND(_bit(code)) != 0

        def hits(length: int, seed: str) -> Column:
            last = F.size(hashes) - length
            places = F.when(last >= 0, F.sequence(F.lit(0), last))
            found = F.filter(places, lambda i: test(seed_hash(hashes, i, seed)))
            hit = lambda i: F.struct(i.alias("place"), seed_hash(hashes, i, seed).alias("code"), F.slice(hashes, i + 1, length).alias("words"))
            return F.coalesce(F.transform(found, hit), F.array())

        places = docs.select("doc_id", F.explode(F.flatten(F.array(*(hits(*seed) for seed in seeds)))).alias("hit"))
    equal = F.aggregate(F.zip_with("hit.words", "item_words", lambda a, b: (a == b).cast("int")), F.lit(0), lambda n, x: n + x)
    length = F.size("item_words")
    return (
        places.join(known, (F.col("hit.code") == known.code) & (F.size("hit.words") == length))
        .withColumn("equal", equal)
        .filter(F.col("equal") >= F.ceil(length * share))
        .groupBy("doc_id", "item_id")
        .agg(
            F.min("hit.place").alias("first_word"),
            F.max(F.col("hit.place") + length).alias("end_word"),
            F.max("equal").alias("equal_words"),
        )
    )


def overlaps(
    docs: DataFrame,
    items: DataFrame,
    seeds: Sequence[str] = SEEDS,
    words: int = OVERLAP_WORDS,
    share: float = OVERLAP_SHARE,
) -> DataFrame:
    """Documents that hold ``words`` consecutive words of an item, ``share`` of them equal.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``.
    Returns one row per pair: ``doc_id``, ``item_id``, ``first_word`` and
    ``end_word`` of the part of the document that overlaps, and ``equal_words``,
    the most equal words found in one comparison. An item with fewer words must
    occur whole, with the same share of equal words, so one of up to four words
    unchanged. A null or empty text never matches. Repeated rows change nothing.
    """
    span = max(map(len, seeds))
    margin = words - 1
    hashes = F.col("hashes")
    coded = lambda places: F.flatten(
        F.array(
            *(
                F.transform(places, lambda i: F.struct(i.alias("place"), seed_hash(hashes, i, s).alias("code")))
                for s in seeds
            )
        )
    )
    listed = items.select("item_id", word_hashes(F.col("text")).alias("hashes")).distinct()
    whole = listed.filter(F.size("hashes") >= words)
    known = (
        whole.select("item_id", "hashes", F.explode(coded(_places(hashes))).alias("hit"))
        .filter("hit.code is not null")
        .select(
            F.col("hit.code").alias("code"),
            "item_id",
            F.lit(words).alias("needed"),
            _around(hashes, F.col("hit.place"), margin, span).alias("item_words"),
        )
    )
    pairs = whole.select(F.explode(F.transform(_places(hashes), lambda i: pair_hash(hashes, i))).alias("code"))
    with constant(_screen(known.select("code").union(pairs))) as screen:
        test = lambda code: F.get(screen, _long(code)).bitwiseAND(_bit(code)) != 0
        # Two words are looked up first, then the whole seed: few places get as far as the join.
        near = F.filter(_places(hashes), lambda i: test(pair_hash(hashes, i)))
        places = (
            docs.select("doc_id", word_hashes(F.col("text")).alias("hashes"))
            .withColumn("near", near)
            .select("doc_id", "hashes", F.explode(F.filter(coded(F.col("near")), lambda hit: test(hit["code"]))).alias("hit"))
        )
    hits = (
        places
        .select(
            "doc_id",
            F.col("hit.code").alias("code"),
            F.col("hit.place").alias("place"),
            _around(hashes, F.col("hit.place"), margin, span).alias("doc_words"),
        )
    )
    equal = F.zip_with("doc_words", "item_words", lambda a, b: F.coalesce((a == b).cast("int"), F.lit(0)))
    runs = F.transform(
        F.sequence(F.lit(1), F.size("equal") - F.col("needed") + 1),
        lambda s: F.struct(
            F.aggregate(F.slice("equal", s, F.col("needed")), F.lit(0), lambda a, x: a + x).alias("equal"),
            s.alias("start"),
        ),
    )
    # Of the comparisons with the most equal words, the first and the last bound the overlap.
    first = F.array_min(F.filter("runs", lambda run: run["equal"] == F.col("best.equal")))["start"]
    word = lambda start: F.greatest(F.col("place") - margin + start - 1, F.lit(0))
    found = (
        hits.join(known, "code")
        .withColumn("equal", equal)
        .withColumn("runs", runs)
        .withColumn("best", F.array_max("runs"))
        .filter(F.col("best.equal") >= F.ceil(F.col("needed") * share))
        .groupBy("doc_id", "item_id")
        .agg(
            F.min(word(first)).alias("first_word"),
            F.max(word(F.col("best.start")) + F.col("needed")).alias("end_word"),
            F.max("best.equal").alias("equal_words"),
        )
    )
    short = listed.filter(F.size("hashes").between(1, words - 1))
    lengths = sorted(row[0] for row in short.select(F.size("hashes")).distinct().collect())
    if not lengths:
        return found
    texts = docs.select("doc_id", word_hashes(F.col("text")).alias("hashes"))
    return found.union(_whole_items(texts, short, lengths, share))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document and benchmark item that overlap, with the place in the document."""
    return overlaps(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
