"""Running aggregates: a task sorts a bounded number of rows, however many there are."""

from __future__ import annotations

from pyspark.sql import functions as F

from clickflow.operators import prefix
from clickflow.operators.running import keyed
from clickflow.plans import profiles
from clickflow.plans.journeys import sessions
from clickflow.plans.words import running_word_count


def test_more_words_take_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(prefix, "ROWS_PER_TASK", 100)
    words = spark.range(2_000).select(F.col("id").alias("line_id"), F.lit(1).alias("pos"), (F.col("id") % 50).cast("string").alias("word"))
    counted = running_word_count(words)
    held = [r["count"] for r in counted.groupBy(F.spark_partition_id()).count().collect()]
    assert len(held) > 8 and max(held) < 500
    assert counted.filter(F.col("running_count") != F.floor(F.col("line_id") / 50) + 1).count() == 0


def test_scans_by_the_same_key_deal_rows_once(spark, monkeypatch):
    monkeypatch.setattr(prefix, "ROWS_PER_TASK", 100)
    hour = 3_600_000
    views = spark.range(1_000).selectExpr("id AS seq", "concat('u', id % 10) AS user_name", "'/' AS url", f"id * {hour // 20} AS ts_ms")
    once = keyed(views, [prefix.running_count("n")], order=("ts_ms", "seq"))
    twice = keyed(once, [prefix.running_count("m")], order=("ts_ms", "seq"))
    assert prefix.spread(once, ["user_name"]) is once
    assert twice.filter("n <> m").count() == 0
    assert sessions(views).agg(F.sum("views")).first()[0] == 1_000


def test_redeliveries_are_found_in_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(profiles, "ROWS_PER_TASK", 100)
    views = spark.range(2_000, numPartitions=1).selectExpr(
        "id AS seq", "concat('e', id % 1900) AS event_uid", "'u' AS user_name", "'/' AS url", "id AS ts_ms", "id AS recv_ms", "'a' AS stream"
    )
    first = profiles.first_deliveries(views)
    held = [r["count"] for r in first.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(held) == 1_900 and len(held) == 20 and max(held) < 200
    assert first.filter("seq >= 1900").isEmpty()
