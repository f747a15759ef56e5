"""Skew-safe prefix scans in arrival order.

Running aggregates ("after each click, ...") are prefix scans over an order
such as ``(recv_ms, seq)``, either per key or over the whole table. Written
naively as ``Window.partitionBy(key).orderBy(...)`` every row of a hot key
lands in one task, and a global window runs in a single task.

Here the order is cut into *arrival buckets*: contiguous ranges of the first
order column, sized from the data so that a bucket holds about
``clickflow.scan.rowsPerBucket`` rows. A scan then runs in three steps:

1. summarise every (key, bucket) with an associative aggregate (a partial
   aggregation, so the shuffle carries one row per key and bucket per task);
2. over those summaries - at most a few rows per bucket and key - take the
   exclusive prefix across buckets (the *carry* into each bucket);
3. join the carry back on (key, bucket) and finish with an ordinary window
   partitioned by (key, bucket).

A hot key is thereby spread over all buckets, and a global scan runs one task
per bucket. Its carry table has one row per bucket, at most ``MAX_BUCKETS``,
so it is broadcast; keyed carry tables are shuffled like the rows, and the
window after the join reuses that partitioning.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from clickflow.session import min_buckets, rows_per_bucket

BUCKET = "_bucket"

# Upper bound on buckets: keeps a global carry table small enough to broadcast
# (one row per bucket). Beyond it buckets just grow larger.
MAX_BUCKETS = 100_000

# Rows that one task sorts, several times if scans follow each other. Left to itself, adaptive
# execution merges partitions until there are about as many as cores, whatever the number of rows.
ROWS_PER_TASK = 300_000

UNBOUNDED = Window.unboundedPreceding
CURRENT = Window.currentRow


def with_arrival_bucket(
    df: DataFrame,
    order_value: Column | str,
    target_rows: int | None = None,
    fewest: int | None = None,
) -> DataFrame:
    """Add ``_bucket``: a non-decreasing function of ``order_value``.

    The limits come from the data: two small aggregations over
    ``order_value`` run when the plan is built, a row count and approximate
    quantiles, so buckets hold about equally many rows however the values are
    spread. Equal ``order_value`` always share a bucket, which keeps ties
    together; nulls share the first one. The column's metadata keeps the row
    count for :func:`spread`.
    """
    spark = df.sparkSession
    target = target_rows or rows_per_bucket(spark)
    fewest = fewest or min_buckets(spark)
    value = (F.col(order_value) if isinstance(order_value, str) else order_value).cast("double")
    n = df.select(value.alias("_v")).agg(F.count("_v")).first()[0]
    counted = {"rows": n}
    buckets = min(MAX_BUCKETS, max(fewest, -(-n // target)), max(n, 1))
    if buckets == 1:
        return df.withColumn(BUCKET, F.lit(0).cast("bigint").alias(BUCKET, metadata=counted))
    shares = [i / buckets for i in range(1, buckets)]
    limits = df.select(value.alias("_v")).agg(F.percentile_approx("_v", shares, 20 * buckets)).first()[0]
    splits = [float("-inf"), *sorted(set(limits)), float("inf")]
    filled = df.withColumn("_v", F.coalesce(value, F.lit(float("-inf"))))
    dealt = Bucketizer(splits=splits, inputCol="_v", outputCol="_at").transform(filled)
    return dealt.withColumn(BUCKET, F.col("_at").cast("bigint").alias(BUCKET, metadata=counted)).drop("_v", "_at")


def spread(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deal ``rows`` by ``keys`` and bucket over so many tasks that none sorts much more than ``ROWS_PER_TASK``.

    Few rows stay as they are, and so do those that an earlier scan has dealt by the same keys.
    """
    known = rows.schema[BUCKET].metadata
    tasks = -(-known.get("rows", 0) // ROWS_PER_TASK)
    if tasks <= 1 or known.get("dealt_by") == list(keys):
        return rows
    return rows.withMetadata(BUCKET, {**known, "dealt_by": list(keys)}).repartition(tasks, *keys, BUCKET)


@dataclass(frozen=True)
class Running:
    """One running aggregate computed by :func:`scan`.

    ``bucket``   aggregate over one (key, bucket) group;
    ``carry``    given the summary column and the key's window over buckets
                 (ordered by bucket, no frame), the value carried into a bucket;
    ``local``    given the (key, bucket) window ordered by arrival, the value
                 within the bucket;
    ``combine``  the final value from carry and local values.
    """

    name: str
    bucket: Column
    carry: Callable[[Column, WindowSpec], Column]
    local: Callable[[WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def summarise(rows: DataFrame, keys: Sequence[str], specs: Sequence[Running]) -> DataFrame:
    """Per (key, bucket): each spec's bucket aggregate as ``_b_<name>``."""
    return rows.groupBy(*keys, BUCKET).agg(*[s.bucket.alias(f"_b_{s.name}") for s in specs])


def scan(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    specs: Sequence[Running],
    summary: DataFrame | None = None,
) -> DataFrame:
    """Add one column per spec to ``rows`` (which must carry ``_bucket``).

    ``summary`` may supply the per (key, bucket) aggregates (columns
    ``_b_<name>``) when they can be derived more cheaply than by aggregating
    ``rows`` again, for example from an earlier scan's summaries.
    """
    keys = list(keys)
    if summary is None:
        summary = summarise(rows, keys, specs)
    over_buckets = Window.partitionBy(*keys).orderBy(BUCKET) if keys else Window.orderBy(BUCKET)
    carried = summary.select(
        *keys,
        BUCKET,
        *[s.carry(F.col(f"_b_{s.name}"), over_buckets).alias(f"_c_{s.name}") for s in specs],
    )
    if not keys:
        carried = F.broadcast(carried)
    joined = spread(rows, keys).join(carried, on=[*keys, BUCKET], how="left")
    local = Window.partitionBy(*keys, BUCKET).orderBy(*order)
    return joined.select(
        *rows.columns,
        *[s.combine(F.col(f"_c_{s.name}"), s.local(local)).alias(s.name) for s in specs],
    )


# ---------------------------------------------------------------------------
# Building blocks for the common running aggregates.


def before(w: WindowSpec) -> WindowSpec:
    return w.rowsBetween(UNBOUNDED, -1)


def up_to(w: WindowSpec) -> WindowSpec:
    return w.rowsBetween(UNBOUNDED, CURRENT)


def running_count(name: str) -> Running:
    """Rows at or before this one (within the key)."""
    return Running(
        name,
        bucket=F.count(F.lit(1)),
        carry=lambda b, w: F.sum(b).over(before(w)),
        local=lambda w: F.count(F.lit(1)).over(up_to(w)),
        combine=lambda c, l: F.coalesce(c, F.lit(0)) + l,
    )


def running_sum(name: str, value: Column) -> Running:
    """Sum of ``value`` at or before this row; use a decimal to avoid overflow."""
    return Running(
        name,
        bucket=F.sum(value),
        carry=lambda b, w: F.sum(b).over(before(w)),
        local=lambda w: F.sum(value).over(up_to(w)),
        combine=lambda c, l: F.coalesce(c + l, l),
    )


def running_max(name: str, value: Column, inclusive: bool = True) -> Running:
    """Largest ``value`` at or before (or strictly before) this row.

    ``value`` may be a struct, giving "the row with the largest ..." with the
    later struct fields breaking ties.
    """
    frame = up_to if inclusive else before
    return Running(
        name,
        bucket=F.max(value),
        carry=lambda b, w: F.max(b).over(before(w)),
        local=lambda w: F.max(value).over(frame(w)),
        combine=lambda c, l: F.greatest(c, l),
    )


def first_in_order(name: str, order: Sequence[str], value: Column) -> Running:
    """``value`` of the key's first row in arrival order (fixed for all rows)."""
    first = F.struct(*[F.col(o) for o in order], value.alias("v"))
    return Running(
        name,
        bucket=F.min(first),
        carry=lambda b, w: F.min(b).over(up_to(w)),
        local=lambda w: F.lit(None),
        combine=lambda c, l: c["v"],
    )


def previous_row(name: str, order: Sequence[str], value: Column) -> Running:
    """``value`` (a struct) of the row immediately before, null for the first."""
    last = F.struct(*[F.col(o).alias(f"_o{i}") for i, o in enumerate(order)], value.alias("v"))
    return Running(
        name,
        bucket=F.max(last),
        carry=lambda b, w: F.lag(b).over(w),
        local=lambda w: F.lag(value).over(w),
        combine=lambda c, l: F.coalesce(l, c["v"]),
    )
