"""Topic helpers and the command line."""

from __future__ import annotations

import datetime as dt

from clickflow.sources import topics


def test_kafka_records_become_click_lines(spark):
    # A made-up Kafka record batch, shaped like the connector's output.
    ts = dt.datetime(2026, 3, 2, 0, 0, 1)
    rows = [("clicks", 0, 5, ts, bytearray(b"ana, /x, 7"), None)]
    kafka = spark.createDataFrame(
        rows, "topic string, partition int, offset long, timestamp timestamp, value binary, key binary"
    )
    got = topics.as_click_lines(kafka).collect()[0]
    assert (got.kafka_partition, got.kafka_offset, got.value) == (0, 5, "ana, /x, 7")


def test_topic_writer_is_configured_without_starting(spark):
    values = spark.readStream.format("rate").load().selectExpr("CAST(value AS STRING) AS value")
    writer = topics.topic_writer(values, "broker:9092", "clicks-out", "/tmp/unused-checkpoint")
    assert writer is not None


def test_command_line_lists_jobs():
    from clickflow.__main__ import jobs

    names = set(jobs())
    assert {"most_active_user", "batch_word_count", "stream_word_count", "rule_in_force"} <= names


def test_inline_rows_get_positions(spark):
    from clickflow.sources.tables import inline

    df = inline(spark, [("Mary", "./home", 1000), ("Bob", "./cart", 2000)], "user_name string, url string, ts_ms bigint")
    assert [tuple(r) for r in df.orderBy("seq").collect()] == [(1, "Mary", "./home", 1000), (2, "Bob", "./cart", 2000)]


def test_text_files_stream_to_word_counts(spark, tmp_path):
    from clickflow.plans.words import count_words
    from clickflow.sources.tables import stream_text

    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "words.txt").write_text("hello world\nhello spark\nhello java\n")
    lines = stream_text(spark, str(tmp_path / "in"))
    counts = count_words(lines, line="value")
    query = counts.writeStream.outputMode("complete").format("memory").queryName("word_counts_test").trigger(availableNow=True).start()
    query.awaitTermination(120)
    got = {r.word: r["count"] for r in spark.sql("SELECT * FROM word_counts_test").collect()}
    query.stop()
    assert got == {"hello": 3, "world": 1, "spark": 1, "java": 1}
