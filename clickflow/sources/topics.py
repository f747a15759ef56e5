"""Message-topic and socket endpoints for the streaming jobs.

The jobs consume a DataFrame with the columns of ``click_lines``; these
helpers build that DataFrame from a Kafka topic, and write rendered values
back to one. They need Spark's Kafka connector on the classpath at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter


def topic_reader(
    spark: SparkSession, servers: str, topic: str, starting_offsets: str = "latest"
) -> DataStreamReader:
    """A Kafka stream reader for ``topic``; offsets are kept in the query's checkpoint.

    ``starting_offsets`` applies only to a query without a checkpoint:
    ``latest`` starts at the end of the topic, ``earliest`` lands every message.
    """
    return (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", "true")
    )


def as_click_lines(kafka: DataFrame) -> DataFrame:
    """Kafka records as click-line rows: the value as text, with its position and time."""
    return kafka.select(
        F.col("topic"),
        F.col("partition").cast("int").alias("kafka_partition"),
        F.col("offset").cast("bigint").alias("kafka_offset"),
        F.col("timestamp").alias("ingest_ts"),
        F.col("value").cast("string").alias("value"),
    )


def topic_writer(values: DataFrame, servers: str, topic: str, checkpoint: str) -> DataStreamWriter:
    """Write a ``value`` column to ``topic`` without keys (at-least-once)."""
    return (
        values.select(F.col("value").cast("string").alias("value"))
        .writeStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .option("checkpointLocation", checkpoint)
    )


def socket_reader(spark: SparkSession, host: str, port: int) -> DataStreamReader:
    """Lines typed into a TCP socket, one row per line (not replayable: tests only)."""
    return spark.readStream.format("socket").option("host", host).option("port", str(port))
