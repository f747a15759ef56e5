"""De-duplicated page views and per-user profile tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.functions.time import MS_PER_DAY
from clickflow.operators.prefix import ROWS_PER_TASK
from clickflow.operators.profile import ProfileTable, batch_profile
from clickflow.session import run_dir
from clickflow.sources.tables import read_table

VIEW_COLUMNS = ("seq", "event_uid", "user_name", "url", "ts_ms", "recv_ms", "stream")


def page_views(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "page_views")


DEDUPE_REDELIVERED_VIEWS_SQL = """
SELECT seq, event_uid, user_name, url, ts_ms, recv_ms, stream FROM (
  SELECT *, row_number() OVER (PARTITION BY event_uid ORDER BY recv_ms, seq) AS r FROM page_views
) WHERE r = 1
"""


def first_deliveries(views: DataFrame) -> DataFrame:
    """The first delivery (by recv_ms, then seq) of each client event id.

    A minimum over (recv_ms, seq, row) per event_uid. Rows hold text, so each
    task sorts what it has. Redeliveries are few, and a file that compresses well
    may hold millions of rows, so larger tables are dealt over more tasks first.
    """
    tasks = -(-views.count() // ROWS_PER_TASK)
    if tasks > 1:
        views = views.select(*VIEW_COLUMNS).repartition(tasks, "event_uid")
    rest = [c for c in VIEW_COLUMNS if c not in ("recv_ms", "seq", "event_uid")]
    first = views.groupBy("event_uid").agg(F.min(F.struct("recv_ms", "seq", *rest)).alias("_f"))
    return first.select(
        F.col("_f.seq").alias("seq"),
        "event_uid",
        *[F.col(f"_f.{c}").alias(c) for c in ("user_name", "url", "ts_ms", "recv_ms", "stream")],
    )


def dedupe_redelivered_views(spark: SparkSession, folder: str) -> DataFrame:
    """Page views without redeliveries: the first delivery of each event id."""
    return first_deliveries(page_views(spark, folder))


USER_PROFILE_UPSERT_SQL = """
SELECT user_name, count(*) AS clicks, min(recv_ms) AS first_recv_ms, max(recv_ms) AS last_recv_ms,
       arg_max({'u': url}, (recv_ms, seq)).u AS last_url, max(ts_ms) AS max_ts_ms
FROM page_views GROUP BY user_name
"""


def merge_daily(spark: SparkSession, views: DataFrame, table: ProfileTable) -> int:
    """Merge ``views`` into ``table`` one UTC day of ``recv_ms`` at a time, in
    date order; days merged before are skipped. Returns days merged.

    The views are read once: one partial aggregation gives every day's
    per-user profile, rebalanced on the day and written to a staging table
    beside the profiles (a few files per day), and the sequential merges
    then read only their day of that small table.
    """
    day = F.floor(F.col("recv_ms") / F.lit(MS_PER_DAY)).cast("bigint").alias("day")
    staging = f"{table.path}/daily-{uuid.uuid4().hex}"
    daily_profiles = batch_profile(views.select("*", day), by=("day",)).hint("rebalance", "day")
    daily_profiles.write.mode("errorifexists").partitionBy("day").parquet(staging)
    daily = spark.read.parquet(staging)
    days = sorted(r.day for r in daily.select("day").distinct().collect())
    merged = 0
    for d in days:
        merged += table.merge_profile(f"day-{d}", daily.where(F.col("day") == d).drop("day"))
    return merged


def user_profile_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Build the per-user profile table by merging each day's page views in turn."""
    table = ProfileTable(spark, run_dir(spark, "user_profile_upsert"))
    merge_daily(spark, page_views(spark, folder), table)
    return table.current()
