"""Row-shaping operators: projections, unpivots, conditional emission, labels.

All are narrow transformations (no shuffle) that one code-generated stage
runs next to the scan; filters reach the Parquet reader as pushed filters.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.functions.text import java_str, render_click
from clickflow.session import ship_package

log = logging.getLogger(__name__)


def project_user(df: DataFrame, user: str = "user_name") -> DataFrame:
    """Each row to its user and a count of one."""
    return df.select("seq", user, F.lit(1).cast("bigint").alias("one"))


def filter_user(df: DataFrame, name: str, user: str = "user_name") -> DataFrame:
    """Rows whose user equals ``name`` exactly (case, spaces and Unicode form matter)."""
    return df.where(F.col(user) == F.lit(name))


def unpivot_fields(df: DataFrame) -> DataFrame:
    """Three rows per click: (seq, 1, user), (seq, 2, url), (seq, 3, ts_ms as text)."""
    values = F.array(F.col("user_name"), F.col("url"), F.col("ts_ms").cast("string"))
    return df.select("seq", F.posexplode(values).alias("pos", "value")).select(
        "seq", (F.col("pos") + 1).cast("int").alias("pos"), "value"
    )


def conditional_unpivot(df: DataFrame, name: str) -> DataFrame:
    """Only the URL for ``name``'s clicks; user, URL and timestamp for everyone else."""

    def field(label: str, value: Column) -> Column:
        return F.struct(F.lit(label).alias("field"), value.cast("string").alias("value"))

    fields = F.when(F.col("user_name") == F.lit(name), F.array(field("url", F.col("url")))).otherwise(
        F.array(
            field("user", F.col("user_name")),
            field("url", F.col("url")),
            field("ts", F.col("ts_ms")),
        )
    )
    return df.select("seq", F.explode(fields).alias("f")).select("seq", "f.field", "f.value")


def conditional_emit(df: DataFrame, first: str, second: str) -> DataFrame:
    """Per click a message for two given users, then the click's rendered text.

    ``first``'s clicks give ``<user>clicks <url>``, ``second``'s give the user
    name, and every click then gives its ``Event{...}`` text at the next pos.
    """
    user = F.col("user_name")
    message = F.when(user == F.lit(first), F.concat(user, F.lit("clicks "), java_str("url"))).when(
        user == F.lit(second), user
    )
    values = F.filter(F.array(message, render_click()), lambda v: v.isNotNull())
    return df.select("seq", F.posexplode(values).alias("pos", "value")).select(
        "seq", (F.col("pos") + 1).cast("int").alias("pos"), "value"
    )


def labelled(df: DataFrame, label: str, name: str = "label") -> DataFrame:
    """Prefix every row with a fixed label column, as a labelled print does."""
    return df.select(F.lit(label).alias(name), *df.columns)


def show_labelled(df: DataFrame, label: str, n: int = 20) -> None:
    """Print up to ``n`` rows under ``label`` (a labelled console sink)."""
    print(f"{label}>")
    labelled(df, label).show(n, truncate=False)


def _utf16_units(urls: pa.Array) -> pa.Array:
    supplementary = pc.count_substring_regex(urls, r"[\x{10000}-\x{10FFFF}]")
    return pc.cast(pc.add(pc.utf8_length(urls), supplementary), pa.int32())


def url_length_rich_map(df: DataFrame) -> DataFrame:
    """URL length in UTF-16 units, with per-task setup and teardown.

    Each task opens once before its first batch and closes once after its
    last, logging its partition index at both ends; in between, whole Arrow
    batches are processed with vectorized kernels.
    """

    def per_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        index = task.partitionId() if task else -1
        rows = 0
        log.info("url length task %d: open", index)
        try:
            for batch in batches:
                rows += batch.num_rows
                yield pa.RecordBatch.from_arrays(
                    [batch.column("seq"), _utf16_units(batch.column("url"))],
                    names=["seq", "url_length"],
                )
        finally:
            log.info("url length task %d: close after %d rows", index, rows)

    ship_package(df.sparkSession)
    return df.select("seq", "url").mapInArrow(per_task, "seq bigint, url_length int")


def branches(df: DataFrame, predicates: Sequence[tuple[str, Column]]) -> DataFrame:
    """One row per (label, row) whose predicate holds, from a single scan.

    Branches are independent: a row may be in several or in none.
    """
    labels = F.filter(
        F.array(*[F.when(p, F.lit(label)) for label, p in predicates]), lambda v: v.isNotNull()
    )
    return df.select(F.explode(labels).alias("label"), *df.columns)


def route(df: DataFrame, routes: Sequence[tuple[str, Column]], otherwise: str = "main") -> DataFrame:
    """Each row to exactly one route: the first predicate that holds, else ``otherwise``."""
    expr = None
    for name, p in routes:
        expr = F.when(p, F.lit(name)) if expr is None else expr.when(p, F.lit(name))
    expr = F.lit(otherwise) if expr is None else expr.otherwise(F.lit(otherwise))
    return df.select(expr.alias("route"), *df.columns)


def write_routes(routed: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write each route to its own folder ``path/route=<name>``."""
    routed.write.mode(mode).partitionBy("route").parquet(path)


def labelled_console(df: DataFrame, label: str, mode: str = "append"):
    """A streaming console sink printing every row under ``label``."""
    return labelled(df, label).writeStream.outputMode(mode).format("console").option("truncate", "false")
