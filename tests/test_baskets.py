"""Basket reminders: SQL, restarts between the micro-batches, and actions exactly one wait apart."""

from __future__ import annotations

import uuid

import pytest

from clickflow.streaming import baskets as B
from tests.compare import assert_same, duck, duck_rows, spark_rows
from tests.test_streaming import run_in_parts


def test_equals_sql(spark, table_dir):
    assert_same(spark_rows(B.abandoned_baskets(spark, table_dir)), duck_rows(duck(table_dir), B.ABANDONED_BASKETS_SQL))


def test_each_reminder_comes_once_across_restarts(spark, table_dir, tmp_path):
    _, out = run_in_parts(spark, table_dir, "user_actions", ["ts_ms", "action_seq"], B.run_basket_reminders, tmp_path)
    assert_same(spark_rows(spark.read.parquet(f"{out}/table")), duck_rows(duck(table_dir), B.ABANDONED_BASKETS_SQL))


def plain_reminders(rows, wait):
    """By the definition: no later basket or purchase of the user within the wait, and the wait is over."""
    rows = sorted(set(rows), key=lambda r: (r[3], r[0]))
    latest = max(r[3] for r in rows)
    found = []
    for i, (seq, user, action, at) in enumerate(rows):
        followed = any(u == user and a in ("basket", "purchase") and t <= at + wait for _, u, a, t in rows[i + 1 :])
        if action == "basket" and not followed and at + wait < latest:
            found.append((seq, user, at, at + wait))
    return found


@pytest.mark.parametrize("files", [1, 3, 7])
def test_bounds_of_the_wait(spark, tmp_path, files):
    # Made up: gaps of one wait, and of one wait and a millisecond; an ending that falls on the latest action.
    times = [("a", [100, 110, 121]), ("b", [100, 111]), ("c", [100, 110]), ("d", [101, 101]), ("e", [120]), ("f", [112]), ("g", [111])]
    events = sorted((t, user) for user, ts in times for t in ts)
    rows = [(i, user, "basket", t) for i, (t, user) in enumerate(events)]
    rows += [(100, "b", "purchase", 111), (101, "f", "purchase", 112), (102, "e", "Basket", 122), (103, "g", None, 112)]
    rows.sort(key=lambda r: (r[3], r[0]))
    source, out = str(tmp_path / "source"), f"{spark.conf.get('spark.checkpoint.dir')}/baskets-{uuid.uuid4().hex}"
    for part in range(files):
        some = rows[len(rows) * part // files : len(rows) * (part + 1) // files]
        some = spark.createDataFrame(some + some[:1], "action_seq long, user_id string, action string, ts_ms long")
        some.coalesce(1).write.mode("append").parquet(f"{source}/user_actions.parquet")
        B.run_basket_reminders(spark, source, out, wait_ms=10)
    found = [tuple(r) for r in spark.read.schema(B.REMINDERS).parquet(f"{out}/table").collect()]
    assert sorted(found) == sorted(plain_reminders(rows, 10)) and found
