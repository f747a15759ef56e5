"""Order stages: SQL, a plain fold, and a busy user spread over many tasks."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from clickflow.operators.machine import Machine, followed
from clickflow.plans import orders
from tests.compare import assert_same, duck, duck_rows, spark_rows


def test_equals_sql(spark, table_dir, many_buckets):
    assert_same(
        spark_rows(orders.order_stage_trace(spark, table_dir)), duck_rows(duck(table_dir), orders.ORDER_STAGE_TRACE_SQL)
    )


def plain_fold(machine, rows):
    state, found = {}, []
    for key, at, event in sorted(rows, key=lambda r: r[1]):
        before = state.get(key, machine.start)
        moves = machine.moves.get(event)
        state[key] = before if moves is None else moves.get(before, before)
        found.append((key, at, event, state[key], moves is None or before in moves))
    return sorted(found, key=lambda r: r[1])


# Made up: a lock that opens after two turns to the left and one to the right.
LOCK = Machine("shut", {"left": {"shut": "half", "half": "ready"}, "right": {"ready": "open"}, "close": {"open": "shut"}})


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from([1, 1, 1, 2]), st.sampled_from(["left", "right", "close", "look", None])), max_size=200))
def test_equals_a_plain_fold(spark, many_buckets, events):
    rows = [(key, i, event) for i, (key, event) in enumerate(events)]
    found = followed(spark.createDataFrame(rows, "who long, at long, event string"), LOCK, "who", "event", ["at"])
    assert sorted(map(tuple, found.collect()), key=lambda r: r[1]) == plain_fold(LOCK, rows)


def test_a_busy_user_is_followed_in_many_tasks(spark, many_buckets):
    rows = spark.range(2000).selectExpr("'one' AS who", "id AS at", "'left' AS event")
    found = followed(rows, LOCK, "who", "event", ["at"])
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        tasks = found.selectExpr("spark_partition_id() AS task").groupBy("task").count().collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(tasks) > 4 and max(task["count"] for task in tasks) < 1000
