"""Repartitioning jobs over page views; every row is kept unchanged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickflow.operators import layout
from clickflow.sources.tables import read_table

VIEW_COLUMNS = ("seq", "event_uid", "user_name", "url", "ts_ms", "recv_ms", "stream")

# Every layout job returns the table unchanged as a multiset.
SAME_ROWS_SQL = "SELECT * FROM page_views"


def page_views(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "page_views").select(*VIEW_COLUMNS)


def partitions(spark: SparkSession) -> int:
    """The session's number of shuffle partitions, which grows with the cluster."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_by_key(spark: SparkSession, folder: str, n: int | None = None) -> DataFrame:
    """All clicks of each user in one of ``n`` partitions."""
    return layout.by_key(page_views(spark, folder), n or partitions(spark), "user_name")


def repartition_random(spark: SparkSession, folder: str, n: int | None = None) -> DataFrame:
    """Clicks spread pseudo-randomly over ``n`` partitions, the same on task retry."""
    return layout.random_spread(page_views(spark, folder), n or partitions(spark))


def repartition_round_robin(spark: SparkSession, folder: str, n: int | None = None) -> DataFrame:
    """Clicks dealt over ``n`` partitions in turn; sizes differ by at most one."""
    return layout.round_robin(page_views(spark, folder), n or partitions(spark))


def rescale_partitions(spark: SparkSession, folder: str, source: int = 2, target: int = 4) -> DataFrame:
    """Clicks processed at ``source`` partitions, then rescaled to ``target``."""
    return layout.rescale(page_views(spark, folder), source, target)
