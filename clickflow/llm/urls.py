"""Judge URLs against a list of sites and paths: a blocked Bloom filter first, an exact join for its hits.

A listing is a host and the start of a path, with a verdict. It covers its host
and every subdomain. Each URL is looked up under the canonical keys that could
cover it: the ends of its host joined to the starts of its path. The filter,
whose size is fixed, turns away keys that no listing has. The few that pass,
true or false, meet the list in a hash join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.llm.common import constant

#: Blocks of the filter, 64 bits each: 512 KB. Beyond some 500,000 listings more keys pass to the join.
FILTER_BLOCKS = 65_536
#: Bits that a key sets in its block.
KEY_BITS = 4

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; empty if there is none."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _block(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(FILTER_BLOCKS)).cast("int")


def _bits(key: Column) -> Column:
    """The bits of a key within its block: six bits of a second hash name each of them."""
    digest = F.xxhash64(key, F.lit("bits"))
    bits = F.lit(0).cast("long")
    for i in range(KEY_BITS):
        place = F.shiftrightunsigned(digest, 6 * i).bitwiseAND(F.lit(63)).cast("int")
        bits = bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), place))
    return bits


def bloom_filter(keys: DataFrame) -> DataFrame:
    """One row ``bits``: the filter's blocks as an array, from the column ``key``."""
    filled = keys.groupBy(_block(F.col("key")).alias("_b")).agg(F.bit_or(_bits(F.col("key"))).alias("_bits"))
    blocks = keys.sparkSession.range(FILTER_BLOCKS).join(filled, F.col("id") == F.col("_b"), "left")
    entry = F.struct("id", F.coalesce("_bits", F.lit(0).cast("long")).alias("bits"))
    return blocks.agg(F.transform(F.array_sort(F.collect_list(entry)), lambda x: x["bits"]).alias("bits"))


def judge(pages: DataFrame, listings: DataFrame, default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to ``pages``, which has a column ``url``.

    ``listings`` has ``host``, ``path`` and ``verdict``; rows with a null are
    ignored, and of equal keys the alphabetically last verdict (``block`` over
    ``allow``) holds. The longest listing that covers a URL decides; where none
    does, ``rule`` is null and ``verdict`` is ``default``. Null URLs and those
    without ``://`` have an empty host and path. Every row of ``pages`` is kept
    once, repeated rows included; its columns called ``host``, ``path``, ``rule``
    or ``verdict`` are replaced.
    """
    labels = F.size(F.split("host", r"\."))
    listed = (
        listings.dropna(subset=["host", "path", "verdict"])
        .withColumn("host", F.translate("host", UPPER, LOWER))
        .groupBy("host", "path")
        .agg(F.max("verdict").alias("verdict"))
        .select(F.concat("host", "path").alias("rule"), F.struct("host", "path").alias("key"), "verdict",
                F.struct(labels.alias("labels"), F.length("path").alias("length")).alias("shape"))
    )
    text = lambda key: F.concat_ws("\n", key["host"], key["path"])
    keys = listed.select(text(F.col("key")).alias("key"))
    shapes = listed.agg(F.collect_set("shape")).scalar()

    judged = pages.withColumns({"host": url_host(F.col("url")), "path": url_path(F.col("url"))})
    sites = judged.select("host", "path").distinct()
    parts = F.split("host", r"\.")
    fitting = F.filter(
        F.col("shapes"), lambda s: (s["labels"] <= F.size("parts")) & (s["length"] <= F.length("path"))
    )
    key = lambda s: F.struct(
        F.array_join(F.slice(F.col("parts"), F.size("parts") - s["labels"] + 1, s["labels"]), ".").alias("host"),
        F.substring(F.col("path"), F.lit(1), s["length"]).alias("path"),
    )
    with constant(bloom_filter(keys)) as bits:
        passes = lambda k: F.get(bits, _block(text(k))).bitwiseAND(_bits(text(k))) == _bits(text(k))
        possible = sites.withColumns({"parts": parts, "shapes": shapes}).select(
            "host", "path", F.explode(F.filter(F.transform(fitting, key), passes)).alias("key")
        )
    hits = (
        possible.join(listed.select("key", "rule", F.col("verdict").alias("found")), "key")
        .groupBy("host", "path")
        .agg(F.max(F.struct(F.length("rule"), "rule", "found")).alias("_best"))
    )
    return (
        judged.drop("rule", "verdict")
        .join(hits, ["host", "path"], "left")
        .withColumns({"rule": F.col("_best.rule"), "verdict": F.coalesce("_best.found", F.lit(default))})
        .drop("_best")
    )
