"""As-of join: give each row the versioned rule in force at its time.

The rule in force at time ``t`` is the rule with the largest
``(valid_from, rule_id)`` among rules with ``valid_from <= t``; a later rule
replaces an earlier one and a tie on ``valid_from`` goes to the larger id.

Two exact plans:

* a small rules table (its row count checked against ``broadcast_limit``)
  becomes half-open validity intervals, listed under the time buckets they
  cover, and is broadcast into a hash join on the bucket with the range as
  a residual test, so the large side is never shuffled and each row meets
  only the intervals of its bucket;
* a large rules table is merged with the rows into one timeline, and a
  skew-safe prefix maximum (:mod:`clickflow.operators.prefix`) carries the
  latest rule forward to every row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickflow.operators import prefix
from clickflow.operators.running import global_

#: Most rules whose intervals are broadcast.
BROADCAST_LIMIT = 1000


def rule_intervals(rules: DataFrame, start: str, rule_id: str) -> DataFrame:
    """Each rule's validity ``[_from, _to)``; ``_to`` is null for the last rule.

    A rule displaced by a larger id at the same start gets an empty interval.
    Only for small, size-checked tables: the window has no partition key.
    """
    w = Window.orderBy(F.col(start), F.col(rule_id))
    return rules.select("*", F.col(start).alias("_from"), F.lead(start).over(w).alias("_to"))


def rule_in_force(
    rows: DataFrame,
    rules: DataFrame,
    time: str,
    payload: Sequence[str],
    start: str = "valid_from_ms",
    rule_id: str = "rule_id",
    row_id: str | None = None,
    broadcast_limit: int = BROADCAST_LIMIT,
) -> DataFrame:
    """``rows`` plus ``rule_id`` and ``payload`` columns of the rule in force
    at each row's ``time`` (all null before the first rule).

    Rules without a start are never in force. ``row_id`` (a unique column of
    ``rows``) orders rows of equal time in the timeline plan; it does not
    change the result. Up to ``broadcast_limit`` rules are broadcast.
    """
    wanted = [rule_id, *payload]
    rules = rules.select(start, *wanted).where(F.col(start).isNotNull())
    lo, hi, n = rules.agg(F.min(start), F.max(start), F.count(start)).first()
    if n > broadcast_limit:
        return _timeline_in_force(rows, rules, time, wanted, start, rule_id, row_id)
    if n == 0:
        return rows.select("*", *[F.lit(None).cast(rules.schema[c].dataType).alias(c) for c in wanted])
    return _bucketed_range_join(rows, rule_intervals(rules, start, rule_id), time, lo, hi, n).drop(start)


# Time buckets per rule in the broadcast range join: the intervals table
# grows to at most (BUCKETS_PER_RULE + 1) rows per rule plus one.
BUCKETS_PER_RULE = 4


def _time_bucket(t: Column, lo: int, width: int, last: int) -> Column:
    """Bucket of time ``t``: -1 before ``lo``, then ``width``-wide steps up to ``last``.

    Decimal arithmetic, so no time value can overflow.
    """
    steps = F.floor((t.cast("decimal(20,0)") - F.lit(lo).cast("decimal(20,0)")) / F.lit(width))
    return F.when(t < F.lit(lo), F.lit(-1)).otherwise(F.least(steps, F.lit(last))).cast("bigint")


def _bucketed_range_join(
    rows: DataFrame, intervals: DataFrame, time: str, lo: int, hi: int, n: int
) -> DataFrame:
    """Left join each row to the interval ``[_from, _to)`` holding its time.

    The ``n`` intervals start from ``lo`` to ``hi`` and are disjoint. Each is listed under every time bucket it
    overlaps, so the join is a broadcast hash join on the row's bucket with
    the range test as a residual condition: a row meets the one or few
    intervals of its bucket instead of every interval.
    """
    last = BUCKETS_PER_RULE * n
    width = max(1, -(-(hi - lo + 1) // last))
    first_bucket = _time_bucket(F.col("_from"), lo, width, last)
    last_bucket = F.when(F.col("_to").isNull(), F.lit(last).cast("bigint")).otherwise(
        _time_bucket(F.col("_to") - F.lit(1), lo, width, last)
    )
    covered = F.when(
        F.col("_to").isNull() | (F.col("_to") > F.col("_from")), F.sequence(first_bucket, last_bucket)
    ).otherwise(F.array().cast("array<bigint>"))
    listed = intervals.select("*", F.explode(covered).alias("_rb"))
    keyed_rows = rows.withColumn("_tb", _time_bucket(F.col(time), lo, width, last))
    cond = (
        (F.col("_tb") == F.col("_rb"))
        & (F.col(time) >= F.col("_from"))
        & (F.col("_to").isNull() | (F.col(time) < F.col("_to")))
    )
    return keyed_rows.join(F.broadcast(listed), cond, "left").drop("_tb", "_rb", "_from", "_to")


def _timeline_in_force(rows, rules, time, wanted, start, rule_id, row_id):
    rule_struct = F.struct(F.col(start).alias("_s"), *[F.col(c) for c in wanted])
    tie = F.col(row_id) if row_id else F.lit(0).cast("bigint")
    left = rows.select(
        F.col(time).alias("_t"),
        F.lit(1).alias("_kind"),
        tie.cast("bigint").alias("_id"),
        F.struct(*[F.col(c) for c in rows.columns]).alias("_row"),
        F.lit(None).cast(rules.select(rule_struct.alias("r")).schema["r"].dataType).alias("_rule"),
    )
    right = rules.select(
        F.col(start).alias("_t"),
        F.lit(0).alias("_kind"),
        F.col(rule_id).cast("bigint").alias("_id"),
        F.lit(None).cast(rows.select(F.struct(*rows.columns).alias("r")).schema["r"].dataType).alias("_row"),
        rule_struct.alias("_rule"),
    )
    timeline = left.unionByName(right)
    scanned = global_(timeline, [prefix.running_max("_in_force", F.col("_rule"))], order=("_t", "_kind", "_id"))
    return scanned.where(F.col("_kind") == 1).select(
        "_row.*", *[F.col("_in_force")[c].alias(c) for c in wanted]
    )
