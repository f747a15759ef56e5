"""The tables the jobs read, with fixed schemas for streaming reads.

Every table is one Parquet file ``<folder>/<name>.parquet``. Batch reads use
the file's own schema; stream reads must declare one, so the schemas are
spelled out here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

PAGE_VIEWS = StructType(
    [
        StructField("seq", LongType()),
        StructField("event_uid", StringType()),
        StructField("user_name", StringType()),
        StructField("url", StringType()),
        StructField("ts_ms", LongType()),
        StructField("recv_ms", LongType()),
        StructField("stream", StringType()),
    ]
)

CLICK_LINES = StructType(
    [
        StructField("line_id", LongType()),
        StructField("topic", StringType()),
        StructField("kafka_partition", IntegerType()),
        StructField("kafka_offset", LongType()),
        StructField("ingest_ts", TimestampType()),
        StructField("value", StringType()),
    ]
)

USER_ACTIONS = StructType(
    [
        StructField("action_seq", LongType()),
        StructField("user_id", StringType()),
        StructField("action", StringType()),
        StructField("ts_ms", LongType()),
        StructField("device", StringType()),
    ]
)

BEHAVIOR_RULES = StructType(
    [
        StructField("rule_id", LongType()),
        StructField("valid_from_ms", LongType()),
        StructField("action1", StringType()),
        StructField("action2", StringType()),
        StructField("note", StringType()),
    ]
)

WORD_LINES = StructType(
    [
        StructField("line_id", LongType()),
        StructField("file_name", StringType()),
        StructField("line_no", IntegerType()),
        StructField("line", StringType()),
    ]
)

SCHEMAS = {
    "page_views": PAGE_VIEWS,
    "click_lines": CLICK_LINES,
    "user_actions": USER_ACTIONS,
    "behavior_rules": BEHAVIOR_RULES,
    "word_lines": WORD_LINES,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch read of one table; Catalyst prunes columns and pushes filters."""
    return spark.read.parquet(table_path(folder, name))


def stream_table(
    spark: SparkSession,
    folder: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read a table as a file stream with its fixed schema.

    ``folder`` may hold several tables. Files called ``<name>*.parquet`` are
    picked up, and so are the part files inside folders of such a name; any
    later one is read as new input.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{folder}/{name}*.parquet")


def stream_text(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Plain text files of ``folder`` as a stream of lines (one ``value`` column).

    With an ``availableNow`` trigger this is a bounded stream: it ends once
    the files present at start are read.
    """
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)


def inline(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Literal rows as a bounded input, with their list position as ``seq`` (from 1)."""
    numbered = [(i + 1, *row) for i, row in enumerate(rows)]
    return spark.createDataFrame(numbered, f"seq bigint, {schema}")
