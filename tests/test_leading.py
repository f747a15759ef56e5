"""Events that led to a goal, against a plain scan of each user's events."""

from __future__ import annotations

import random

from clickflow.operators.leading import leading_events


def plain(rows, goal, steps, lookback):
    found, before = [], {}
    for who, event, at, seq in sorted(rows, key=lambda r: (r[2], r[3])):
        seen = before.setdefault(who, [])
        if event == goal:
            latest = [e for e in seen[::-1][:steps] if at - e[2] <= lookback]
            found += [(who, seq, i, e[0], e[1], at - e[2]) for i, e in enumerate(latest, 1)]
            seen.clear()
        else:
            seen.append((seq, event, at))
    return sorted(found, key=str)


def test_equals_a_plain_scan(spark):
    rng = random.Random(4)
    # Made up: a busy user, times below zero, ties, and events exactly one lookback apart.
    rows = [(rng.choice("aaab"), rng.choice(["look", "ask", None, "buy"]), rng.randrange(-400, 400), i) for i in range(600)]
    rows += [("c", "look", 0, 900), ("c", "buy", 50, 901), ("d", "look", 0, 902), ("d", "buy", 51, 903), ("e", "buy", 7, 904)]
    table = spark.createDataFrame(rows, "who string, what string, at long, seq long")
    for steps in (1, 3):
        found = leading_events(table, "who", "what", "at", "seq", "buy", steps, 50).collect()
        assert sorted(map(tuple, found), key=str) == plain(rows, "buy", steps, 50)


def test_a_busy_user_is_spread_over_tasks(spark):
    rows = spark.range(4000).selectExpr("'one' AS who", "if(id % 4 = 3, 'buy', 'look') AS what", "id AS at", "id AS seq")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = leading_events(rows, "who", "what", "at", "seq", "buy", 3, 100)
        tasks = found.selectExpr("spark_partition_id() AS task").groupBy("task").count().collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sum(t["count"] for t in tasks) == 3000 and len(tasks) > 4
