"""Audit copies of a web archive with Merkle trees over ordered offset ranges.

Records are hashed one by one. A leaf of the tree covers a fixed range of bytes
of one archive file and hashes the offsets, lengths and digests of the records
that start there; every node above hashes its children in order. Two copies are
equal if their roots are. Where roots differ, the audit reads only the children
of nodes that differ, level by level, down to the damaged records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickflow.llm.common import settled

#: Pages in one archive file, bytes under one leaf, children of one node.
FILE_PAGES = 1_000
LEAF_BYTES = 65_536
FANOUT = 16


def warc_record(url: Column, html: Column, date: str) -> Column:
    """The WARC resource record of a page; a null URL or page is written as an empty one."""
    url, html = F.coalesce(url, F.lit("")), F.coalesce(html, F.lit(""))
    digest = F.md5(F.concat_ws("\n", url, html))
    parts = [F.substring(digest, start, n) for start, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    lines = [
        F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:uuid:"),
        F.concat_ws("-", *parts),
        F.lit(f">\r\nWARC-Date: {date}\r\nWARC-Target-URI: "),
        F.regexp_replace(url, r"[\r\n]", " "),
        F.lit("\r\nContent-Type: text/html\r\nContent-Length: "),
        F.octet_length(html).cast("string"),
        F.lit("\r\n\r\n"),
        html,
        F.lit("\r\n\r\n"),
    ]
    return F.concat(*lines)


def fingerprint(record: Column) -> Column:
    """The SHA-256 digest of a record."""
    return F.sha2(record, 256)


def with_offsets(records: DataFrame, key: str, file_pages: int = FILE_PAGES) -> DataFrame:
    """Lay records out in archive files: add ``file`` and ``offset`` to rows with ``key`` and ``length``.

    A file holds the records whose keys share a range of ``file_pages``; null
    keys come first in file -1.
    """
    order = Window.partitionBy("file").orderBy(key, "length").rowsBetween(Window.unboundedPreceding, -1)
    return records.withColumn("file", F.coalesce(F.floor(F.col(key) / file_pages), F.lit(-1))).withColumn(
        "offset", F.coalesce(F.sum("length").over(order), F.lit(0))
    )


def _nodes(rows: DataFrame, place: list[Column], *content: str) -> DataFrame:
    """Hash the ordered ``content`` of every node of every copy."""
    entries = F.transform(F.array_sort(F.collect_list(F.struct(*content))), lambda e: F.concat_ws(":", *(e[c] for c in content)))
    return rows.groupBy("copy", *place).agg(F.sha2(F.array_join(entries, "\n"), 256).alias("hash"))


def _steps(files: tuple[int, int], last_part: int, fanout: int) -> list[str]:
    """What each level above the leaves joins: parts of a file until it is one node, then files."""
    steps = []
    while last_part:
        last_part //= fanout
        steps.append("part")
    while files[0] != files[1]:
        files = tuple(n // fanout if n >= 0 else -(-n // fanout) for n in files)
        steps.append("file")
    return steps


def _above(step: str, fanout: int) -> list[Column]:
    """The node above one. ``div`` rounds towards zero, so files numbered below and above zero also meet in one root."""
    return [F.expr(f"{name} div {fanout}" if name == step else name).alias(name) for name in ("file", "part")]


def _differing(nodes: DataFrame) -> DataFrame:
    """Nodes that are not the same in both copies."""
    return (
        nodes.groupBy("file", "part")
        .agg(F.min("hash").alias("_lo"), F.max("hash").alias("_hi"), F.count("*").alias("_n"))
        .filter("_n < 2 or _lo <> _hi")
        .select("file", "part")
    )


def audit(
    original: DataFrame, replica: DataFrame, leaf_bytes: int = LEAF_BYTES, fanout: int = FANOUT
) -> DataFrame:
    """Records that are not the same in two copies of an archive.

    Both inputs have ``file``, ``offset``, ``length`` and ``digest``. Returns
    ``file``, ``offset``, ``status`` (``altered``, ``missing`` from the replica or
    ``extra`` in it), and the digests of both copies. Repeated rows at one offset
    count as one record unless their digests differ, in which case the smallest
    digests are compared. Nulls in ``file`` or ``offset`` leave a record out. Two
    empty copies are equal.
    """
    columns = ["file", "offset", "length", "digest"]
    both = original.select(*columns, F.lit(0).alias("copy")).union(replica.select(*columns, F.lit(1).alias("copy")))
    records = settled(
        both.dropna(subset=["file", "offset"])
        .groupBy("copy", "file", "offset")
        .agg(F.min("length").alias("length"), F.min(F.coalesce("digest", F.lit(""))).alias("digest")),
        "archive-records",
    )
    records = records.withColumn("part", F.floor(F.col("offset") / leaf_bytes))
    first, last, parts = records.agg(F.min("file"), F.max("file"), F.max("part")).first()
    steps = _steps((first, last), parts, fanout)
    levels = [settled(_nodes(records, [F.col("file"), F.col("part")], "offset", "length", "digest"), "archive-leaves")]
    for step in steps:
        levels.append(settled(_nodes(levels[-1], _above(step, fanout), "file", "part", "hash"), "archive-nodes"))
    differing = _differing(levels.pop())
    for step in reversed(steps):
        parents = settled(differing, "archive-differences").toDF("_file", "_part")
        above = levels.pop().select("*", *(c.alias(f"_{name}") for c, name in zip(_above(step, fanout), ("file", "part"))))
        differing = _differing(above.join(parents, ["_file", "_part"], "left_semi"))
    damaged = records.join(differing, ["file", "part"], "left_semi")
    digest = lambda copy: F.max(F.when(F.col("copy") == copy, F.col("digest")))
    status = F.when(F.col("replica_digest").isNull(), "missing").when(F.col("digest").isNull(), "extra").otherwise("altered")
    return (
        damaged.groupBy("file", "offset")
        .agg(digest(0).alias("digest"), digest(1).alias("replica_digest"))
        .filter(~F.col("digest").eqNullSafe(F.col("replica_digest")))
        .select("file", "offset", status.alias("status"), "digest", "replica_digest")
    )
