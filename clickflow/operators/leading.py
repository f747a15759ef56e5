"""The events that led to each goal, by a table function over every user's ordered events.

The table function sees one event at a time and keeps only the last few. Events
are dealt to ranges of time as long as the lookback, and each range also gets the
one before it to read up on, so a busy user is spread over many tasks.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from clickflow.functions.time import floor_to
from clickflow.session import ship_package


class LeadingEvents:
    """For each ``goal`` up to ``steps`` rows: the latest events since the goal before it, the last one first."""

    def __init__(self) -> None:
        self.recent: deque = deque()

    def eval(self, event: Row, goal: str, steps: int, lookback_ms: int) -> Iterator[tuple]:
        if event["event"] != goal:
            self.recent.append((event["id"], event["event"], event["at"]))
            if len(self.recent) > steps:
                self.recent.popleft()
            return
        if not event["earlier"]:
            for step, (seq, name, at) in enumerate(reversed(self.recent), 1):
                if event["at"] - at <= lookback_ms:
                    yield event["who"], event["id"], step, seq, name, event["at"] - at
        self.recent.clear()


def leading_events(
    rows: DataFrame, key: str, event: str, time: str, row_id: str, goal: str, steps: int, lookback_ms: int
) -> DataFrame:
    """Up to ``steps`` events of the same ``key`` in the ``lookback_ms`` before each ``goal``, back to the goal before it.

    Events are ordered by ``time`` in milliseconds and then by ``row_id``, both
    whole numbers without nulls. Returns ``key``, ``goal_id``, ``step`` (1 for the
    last event before the goal), ``id``, ``event`` and ``before_ms``. A goal without
    such events gives no row; an event that is null counts as one.
    """
    ship_package(rows.sparkSession)
    found = F.udtf(
        LeadingEvents, returnType="who string, goal_id bigint, step int, id bigint, event string, before_ms bigint"
    )
    start = floor_to(time, lookback_ms)
    ranges = F.array(
        F.struct(start.alias("start"), F.lit(False).alias("earlier")),
        F.struct((start + lookback_ms).alias("start"), F.lit(True).alias("earlier")),
    )
    dealt = rows.select(
        F.col(key).alias("who"), F.col(event).alias("event"), F.col(time).alias("at"), F.col(row_id).alias("id"), F.inline(ranges)
    )
    ordered = dealt.asTable().partitionBy("who", "start").orderBy("at", "id")
    return found(ordered, F.lit(goal), F.lit(steps), F.lit(lookback_ms)).withColumnRenamed("who", key)
