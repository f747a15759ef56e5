"""Per-user profiles that are merged batch by batch into a stored table.

A profile row holds: clicks, first and last arrival (recv_ms), the URL of
the last click in arrival order, and the largest event time. Every figure
combines associatively, so a profile of several batches equals the profile
of their union - the basis of an idempotent, incremental upsert.

A merge writes only its own batch's profiles and then a record that the batch
is complete; readers combine the recorded batches. A batch merged twice (for
example replayed after a failure) changes nothing, an unfinished write is
never read, and no folder is ever rewritten.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

STORED = (
    "user_name string, clicks bigint, first_recv_ms bigint, last_recv_ms bigint, last_seq bigint, last_url string, "
    "max_ts_ms bigint"
)


def batch_profile(views: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Profiles of one batch (or of each value of ``by``); a partial
    aggregation, so hot users combine map-side."""
    agg = views.groupBy(*by, "user_name").agg(
        F.count(F.lit(1)).alias("clicks"),
        F.min("recv_ms").alias("first_recv_ms"),
        F.max(F.struct("recv_ms", "seq", "url")).alias("_last"),
        F.max("ts_ms").alias("max_ts_ms"),
    )
    return agg.select(
        *by,
        "user_name",
        "clicks",
        "first_recv_ms",
        F.col("_last.recv_ms").alias("last_recv_ms"),
        F.col("_last.seq").alias("last_seq"),
        F.col("_last.url").alias("last_url"),
        "max_ts_ms",
    )


def combined(profiles: DataFrame) -> DataFrame:
    """One profile per user from the profiles of several batches."""
    agg = profiles.groupBy("user_name").agg(
        F.sum("clicks").alias("clicks"),
        F.min("first_recv_ms").alias("first_recv_ms"),
        F.max(F.struct("last_recv_ms", "last_seq", "last_url")).alias("_last"),
        F.max("max_ts_ms").alias("max_ts_ms"),
    )
    return agg.select("user_name", "clicks", "first_recv_ms", "_last.last_recv_ms", "_last.last_url", "max_ts_ms")


class ProfileTable:
    """A profile table at ``path``, with a record of each merged batch."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.profiles = f"{self.path}/profiles"
        self.records = f"{self.path}/merged"

    def merged_batches(self, batch_id: str | None = None) -> DataFrame | None:
        """``batch`` and ``attempt`` of all complete merges, or of one batch; None if there are none."""
        path = self.records if batch_id is None else f"{self.records}/batch={batch_id}"
        try:
            return self.spark.read.schema("attempt string, batch string").option("basePath", self.records).parquet(path)
        except AnalysisException:
            return None

    def current(self) -> DataFrame | None:
        """The profiles over all merged batches; None before the first merge."""
        merged = self.merged_batches()
        if merged is None:
            return None
        chosen = merged.groupBy("batch").agg(F.min("attempt").alias("attempt"))
        stored = self.spark.read.schema(f"{STORED}, batch string, attempt string").parquet(self.profiles)
        return combined(stored.join(chosen, ["batch", "attempt"], "left_semi"))

    def merge(self, batch_id: str, views: DataFrame) -> bool:
        """Merge one batch of page views; False if the batch was merged before."""
        return self.merge_profile(batch_id, lambda: batch_profile(views))

    def merge_profile(self, batch_id: str, profile: DataFrame | Callable[[], DataFrame]) -> bool:
        """Merge a batch already aggregated by :func:`batch_profile` (given as a
        DataFrame or a function making one); False if merged before."""
        if self.merged_batches(batch_id) is not None:
            return False
        update = profile() if callable(profile) else profile
        attempt = uuid.uuid4().hex
        update.write.mode("errorifexists").parquet(f"{self.profiles}/batch={batch_id}/attempt=a{attempt}")
        record = self.spark.range(1).select(F.lit(f"a{attempt}").alias("attempt"))
        record.write.mode("append").parquet(f"{self.records}/batch={batch_id}")
        return True
