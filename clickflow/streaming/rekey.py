"""Republish valid clicks by user, so that each user's clicks lie in one partition of the new topic, in order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.operators import prefix
from clickflow.operators.ingest import parse_clicks, rejected_lines, valid_clicks
from clickflow.session import run_dir, ship_package
from clickflow.sources.topic_files import TopicFiles
from clickflow.streaming.jobs import _finish
from clickflow.streaming.runner import kept, read_batches, read_latest_batch, write_batch

PUBLISHED = "line_id bigint, key string, value string, out_partition int, out_offset bigint"


def numbered(messages: DataFrame, ends: dict[int, int]) -> DataFrame:
    """Give messages the next offsets of their partitions, in order of arrival; ``ends`` are the first free ones.

    A partition that gets most of the messages is numbered by many tasks.
    """
    arrival = F.unix_micros("ingest_ts").alias("_arrival")
    rows = prefix.with_arrival_bucket(messages.select("*", arrival), "_arrival")
    counted = prefix.scan(rows, ["out_partition"], ["_arrival", "line_id"], [prefix.running_count("_n")])
    first = F.lit(0)
    for partition, end in ends.items():
        first = F.when(F.col("out_partition") == partition, end).otherwise(first)
    return counted.withColumn("out_offset", first + F.col("_n") - 1)


def run_rekey_clicks(
    spark: SparkSession, source: str, out: str, partitions: int = 4, starting_offsets: str = "earliest", trigger_s=None
):
    """Read the ``clicks`` messages under ``source`` and publish the valid ones under ``out/topic``.

    A message keeps its text and gets its user as key. Others go to
    ``out/quarantine``. Each micro-batch is published whole once it is written.
    With ``starting_offsets='latest'`` the first start skips what is there.
    """
    ship_package(spark)
    spark.dataSource.register(TopicFiles)
    lines = (
        spark.readStream.format("topic-files").option("path", source).option("startingOffsets", starting_offsets).load()
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        before = read_latest_batch(spark, f"{out}/ends", before=batch_id)
        ends = {row.out_partition: row.end for row in before.collect()} if before is not None else {}
        with kept(parse_clicks(batch)) as parsed:
            write_batch(rejected_lines(parsed), f"{out}/quarantine", batch_id)
            keyed = valid_clicks(parsed).select(
                "line_id",
                F.col("user_name").alias("key"),
                "value",
                F.pmod(F.xxhash64("user_name"), F.lit(partitions)).cast("int").alias("out_partition"),
                "ingest_ts",
            )
            write_batch(numbered(keyed, ends).select("line_id", "key", "value", "out_partition", "out_offset"), f"{out}/topic", batch_id)
            known = spark.createDataFrame(list(ends.items()), "out_partition int, n bigint")
            added = keyed.groupBy("out_partition").agg(F.count(F.lit(1)).alias("n"))
            write_batch(known.unionByName(added).groupBy("out_partition").agg(F.sum("n").alias("end")), f"{out}/ends", batch_id)

    return _finish(lines.where("topic = 'clicks'").writeStream.foreachBatch(publish), out, trigger_s)


def rekey_click_topic(spark: SparkSession, folder: str) -> DataFrame:
    """The messages published for all clicks in ``folder``."""
    out = run_dir(spark, "rekey_click_topic")
    run_rekey_clicks(spark, folder, out)
    return read_batches(spark, f"{out}/topic", PUBLISHED).select("line_id", "key", "value", "out_partition", "out_offset")
