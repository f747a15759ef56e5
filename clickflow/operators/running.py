"""Per-user running aggregates in arrival order, one output row per input row.

Arrival order is an explicit, total order given by columns (by default
``recv_ms`` then ``seq``). All operators go through the skew-safe scan of
:mod:`clickflow.operators.prefix`, so a user holding a large share of the
rows is still processed by many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickflow.operators import prefix
from clickflow.operators.prefix import BUCKET, Running, scan, with_arrival_bucket

ARRIVAL = ("recv_ms", "seq")
USER = "user_name"


def bucketed(df: DataFrame, order: Sequence[str] = ARRIVAL) -> DataFrame:
    """``df`` with arrival buckets on its first order column (reused if present)."""
    return df if BUCKET in df.columns else with_arrival_bucket(df, order[0])


def keyed(
    df: DataFrame,
    specs: Sequence[Running],
    key: str | Sequence[str] = USER,
    order: Sequence[str] = ARRIVAL,
    summary: DataFrame | None = None,
) -> DataFrame:
    """Run ``specs`` per key in arrival order; ``_bucket`` stays on the result."""
    keys = [key] if isinstance(key, str) else list(key)
    return scan(bucketed(df, order), keys, order, specs, summary)


def arrival_order(df: DataFrame, specs: Sequence[Running], key: str = USER, order: Sequence[str] = ARRIVAL) -> DataFrame:
    """:func:`keyed` for rows of any kind: those without a key count as one more key, those without a time come last."""
    time, *ties = order
    rows = df.withColumns(
        {
            "_key": F.coalesce(key, F.lit("")),
            "_has_key": F.col(key).isNotNull(),
            "_time": F.coalesce(time, F.lit(2**63 - 1)),
        }
    )
    return keyed(rows, specs, ("_key", "_has_key"), ("_time", *ties)).drop("_key", "_has_key", "_time", BUCKET)


def global_(
    df: DataFrame,
    specs: Sequence[Running],
    order: Sequence[str] = ARRIVAL,
    summary: DataFrame | None = None,
) -> DataFrame:
    """Run ``specs`` over the whole table in arrival order."""
    return scan(bucketed(df, order), [], order, specs, summary)


def max_by_earliest(value: str, order: Sequence[str], payload: Sequence[str]) -> Column:
    """Struct ordering rows by largest ``value``, then earliest in ``order``."""
    return F.struct(
        F.col(value).alias("m"),
        *[(-F.col(o)).alias(f"_neg{i}") for i, o in enumerate(order)],
        *[F.col(p) for p in payload],
    )


def recent_history(
    df: DataFrame,
    k: int,
    item: Column,
    key: str = USER,
    order: Sequence[str] = ARRIVAL,
    name: str = "history",
) -> DataFrame:
    """After each row, the key's last ``k`` rows up to it, oldest first.

    Within a bucket a sliding window collects up to ``k`` items. The rows
    before a bucket come from the tails (last ``k`` items) of the key's
    earlier buckets; at most ``k`` earlier buckets can contribute, so the
    carried list never exceeds ``k * k`` items.
    """
    rows = bucketed(df, order)
    local = Window.partitionBy(key, BUCKET).orderBy(*order)
    whole = Window.partitionBy(key, BUCKET)
    ranked = rows.withColumn("_item", item).select(
        "*",
        F.collect_list("_item").over(local.rowsBetween(-(k - 1), 0)).alias("_local"),
        F.row_number().over(local).alias("_i"),
        F.count(F.lit(1)).over(whole).alias("_n"),
    )
    tails = (
        ranked.where(F.col("_i") > F.col("_n") - k)
        .groupBy(key, BUCKET)
        .agg(F.sort_array(F.collect_list(F.struct(F.col("_i"), F.col("_item")))).alias("_t"))
        .select(key, BUCKET, F.transform("_t", lambda x: x["_item"]).alias("_tail"))
    )
    over_buckets = Window.partitionBy(key).orderBy(BUCKET)
    carried = tails.select(
        key,
        BUCKET,
        F.flatten(F.collect_list("_tail").over(over_buckets.rowsBetween(-k, -1))).alias("_before"),
    )
    joined = ranked.join(carried, on=[key, BUCKET], how="left")
    need = F.greatest(F.lit(0), F.lit(k) - F.col("_i"))
    earlier = F.coalesce(F.col("_before"), F.array().cast(joined.schema["_local"].dataType))
    from_before = F.when(
        need > 0,
        F.slice(earlier, F.greatest(F.lit(1), F.size(earlier) - need + 1), need),
    ).otherwise(F.array().cast(joined.schema["_local"].dataType))
    return joined.withColumn(name, F.concat(from_before, F.col("_local"))).drop(
        "_item", "_local", "_i", "_n", "_before"
    )
