"""Jobs over the raw click topic (the ``click_lines`` table).

Parsing follows :mod:`clickflow.operators.ingest`; invalid lines never
disappear silently - they go to a quarantine output with their id and text.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.functions.text import render_click
from clickflow.functions.time import utc_date
from clickflow.operators.ingest import VALID, parse_clicks, rejected_lines, valid_clicks
from clickflow.plans.lateness import with_watermark_ms
from clickflow.session import run_dir
from clickflow.sources.tables import read_table

CLICKS_TOPIC = "clicks"

# The parse rule in DuckDB SQL, shared by the result statements below.
PARSED_SQL = r"""
WITH f AS (
  SELECT line_id, topic, ingest_ts, value, string_split(value, ',') AS parts FROM click_lines
), t AS (
  SELECT line_id, topic, ingest_ts, value,
         regexp_replace(parts[1], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS u,
         regexp_replace(parts[2], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS l,
         regexp_replace(parts[3], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS n,
         len(parts) AS k
  FROM f
)
SELECT line_id, topic, ingest_ts, value, u AS user_name, l AS url,
       CASE WHEN k >= 3 AND regexp_full_match(n, '[+-]?[0-9]+') THEN TRY_CAST(n AS BIGINT) END AS ts_ms
FROM t
"""


def click_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "click_lines")


PARSE_CLICK_LINES_SQL = f"""
SELECT line_id, user_name, url, ts_ms FROM ({PARSED_SQL}) WHERE ts_ms IS NOT NULL
"""


TOPIC_URL_COUNTS_SQL = f"SELECT url, count(*) AS views FROM ({PARSE_CLICK_LINES_SQL}) GROUP BY url"


def parse_click_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Typed clicks from every valid raw line; see :func:`parse_click_lines_split`."""
    return valid_clicks(parse_clicks(click_lines(spark, folder))).select(
        "line_id", "user_name", "url", "ts_ms"
    )


def parse_click_lines_split(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """(clicks, rejects): together they hold every input line exactly once."""
    parsed = parse_clicks(click_lines(spark, folder))
    clicks = valid_clicks(parsed).select("line_id", "user_name", "url", "ts_ms")
    return clicks, rejected_lines(parsed)


def clean_clicks(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean clicks, quarantine) from raw lines.

    Valid clicks with an empty user are quarantined as well. Clicks equal in
    (user_name, url, ts_ms) are one click, kept as the message with the
    smallest line_id; the de-duplication is a partial hash aggregation
    (line ids are unique, so ``min_by`` picks one message exactly).
    """
    parsed = parse_clicks(lines)
    keep = F.col(VALID) & (F.col("user_name") != F.lit(""))
    quarantine = parsed.where(~keep).select(
        "line_id",
        "value",
        F.when(~F.col(VALID), F.lit("unparsable")).otherwise(F.lit("empty user")).alias("reason"),
    )
    first = (
        parsed.where(keep)
        .groupBy("user_name", "url", "ts_ms")
        .agg(
            F.min("line_id").alias("line_id"),
            F.min_by("ingest_ts", "line_id").alias("ingest_ts"),
        )
    )
    clean = first.select(
        "line_id",
        "user_name",
        "url",
        "ts_ms",
        "ingest_ts",
        utc_date("ts_ms").alias("event_date"),
    )
    return clean, quarantine


def write_clean_clicks(lines: DataFrame, table: str, quarantine_table: str) -> str:
    """Write clean clicks partitioned by event date, and the quarantine beside.

    Each run writes a new version of both tables (``version=<n>`` folders,
    increasing with time). A record in ``<table>-complete`` follows once both
    are written, and readers take the newest recorded version, so a rerun on
    the same input yields the same table with no duplicates, an unfinished
    write is never read, and no earlier file is deleted. Returns the version.
    """
    clean, quarantine = clean_clicks(lines)
    version = f"{time.time_ns():020d}"
    # Rebalance on the partition column before the partitioned write: tasks
    # then hold few dates each (files per date stay few instead of one per
    # task), and adaptive execution splits a date too large for one task.
    clean = clean.hint("rebalance", "event_date")
    clean.write.mode("errorifexists").partitionBy("event_date").parquet(f"{table}/version={version}")
    quarantine.write.mode("errorifexists").parquet(f"{quarantine_table}/version={version}")
    record = lines.sparkSession.range(1).select(F.lit(version).alias("version"))
    for written in (quarantine_table, table):
        record.write.mode("append").parquet(f"{written}-complete")
    return version


# Stated because a version without any valid line has no file to take a schema from.
CLEAN_SCHEMA = "line_id bigint, user_name string, url string, ts_ms bigint, ingest_ts timestamp, event_date date"


def read_versioned(spark: SparkSession, table: str, schema: str | None = None) -> DataFrame:
    """The newest complete version of a table written by :func:`write_clean_clicks`."""
    newest = spark.read.parquet(f"{table}-complete").agg(F.max("version")).first()[0]
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(f"{table}/version={newest}")


CLEAN_CLICK_INGEST_SQL = f"""
WITH p AS (SELECT * FROM ({PARSED_SQL}) WHERE ts_ms IS NOT NULL AND user_name <> ''),
m AS (SELECT user_name, url, ts_ms, arg_min({{'id': line_id, 'ts': ingest_ts}}, line_id) AS f FROM p GROUP BY 1, 2, 3)
SELECT f.id AS line_id, user_name, url, ts_ms, f.ts AS ingest_ts,
       CAST(make_timestamp(ts_ms * 1000) AS DATE) AS event_date
FROM m
"""


def clean_click_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest raw click lines into a clean, de-duplicated table partitioned by
    event date, with a quarantine table of bad lines; returns the table."""
    out = run_dir(spark, "clean_click_ingest")
    write_clean_clicks(click_lines(spark, folder), f"{out}/clicks", f"{out}/quarantine")
    table = read_versioned(spark, f"{out}/clicks", CLEAN_SCHEMA)
    return table.select("line_id", "user_name", "url", "ts_ms", "ingest_ts", "event_date")


SOCKET_LATE_FLAGS_SQL = f"""
WITH p AS (SELECT * FROM ({PARSED_SQL}) WHERE ts_ms IS NOT NULL),
w AS (
  SELECT line_id, user_name, url, ts_ms,
         max(ts_ms) OVER (ORDER BY ingest_ts, line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 2001 AS wm_ms
  FROM p
)
SELECT line_id, user_name, url, ts_ms, wm_ms, coalesce(ts_ms <= wm_ms, false) AS is_late FROM w
"""


def late_flags_for_lines(lines: DataFrame, delay_ms: int = 2000) -> DataFrame:
    """Parse lines, keep valid clicks in (ingest time, line id) order and flag
    those behind a watermark tolerating ``delay_ms`` of disorder."""
    clicks = valid_clicks(parse_clicks(lines)).withColumn("_arrival", F.unix_micros("ingest_ts"))
    flagged = with_watermark_ms(clicks, delay_ms, order=("_arrival", "line_id"))
    return flagged.select("line_id", "user_name", "url", "ts_ms", "wm_ms", "is_late")


def socket_late_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Valid click lines with the 2 s watermark each met and whether it was late."""
    return late_flags_for_lines(click_lines(spark, folder))


CLICK_TOPIC_ETL_SQL = f"""
SELECT line_id, 'Event{{user=''' || user_name || ''', url=''' || url || ''', timestamp=' || CAST(ts_ms AS VARCHAR) || '}}' AS value
FROM ({PARSED_SQL}) WHERE ts_ms IS NOT NULL AND topic = '{CLICKS_TOPIC}'
"""


def rendered_topic(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rendered output messages, quarantined lines) for one topic's lines."""
    parsed = parse_clicks(lines)
    out = valid_clicks(parsed).select("line_id", render_click().alias("value"))
    return out, rejected_lines(parsed)


CLICK_TOPIC_LANDING_SQL = f"""
SELECT kafka_partition, kafka_offset, ingest_ts, value FROM click_lines WHERE topic = '{CLICKS_TOPIC}'
"""
