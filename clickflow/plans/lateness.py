"""Watermarks and lateness over page views in arrival order.

A watermark with disorder tolerance ``D`` seen by row ``r`` is the largest
event time among the rows before ``r``, minus ``D``, minus 1 ms; it is null
for the first row. A row is late when its event time is at or below it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.operators import prefix
from clickflow.operators.running import global_
from clickflow.sources.tables import read_table

EDGE_A = "edge-a"
EDGE_B = "edge-b"
HOUR_MS = 3_600_000


def page_views(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "page_views")


def with_watermark_ms(df: DataFrame, delay_ms: int, order=("recv_ms", "seq"), ts: str = "ts_ms") -> DataFrame:
    """Add ``wm_ms`` and ``is_late`` for a watermark tolerating ``delay_ms`` of disorder."""
    seen = global_(df, [prefix.running_max("_seen", F.col(ts), inclusive=False)], order)
    wm = F.try_subtract(F.col("_seen"), F.lit(delay_ms + 1).cast("bigint"))
    return seen.withColumn("wm_ms", wm).withColumn(
        "is_late", F.coalesce(F.col(ts) <= F.col("wm_ms"), F.lit(False))
    ).drop("_seen")


WATERMARK_AUDIT_SQL = """
SELECT seq, ts_ms,
       max(ts_ms) OVER (ORDER BY recv_ms, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 1 AS wm_ms
FROM page_views
"""


def watermark_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Each click's event time and the zero-disorder watermark it met on arrival."""
    views = page_views(spark, folder).select("seq", "ts_ms", "recv_ms")
    return with_watermark_ms(views, 0).select("seq", "ts_ms", "wm_ms")


LATE_DELAY_MS = 2000

LATE_EVENT_FLAGS_SQL = f"""
WITH w AS (
  SELECT seq, ts_ms,
         max(ts_ms) OVER (ORDER BY recv_ms, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           - {LATE_DELAY_MS} - 1 AS wm_ms
  FROM page_views
)
SELECT seq, ts_ms, wm_ms, coalesce(ts_ms <= wm_ms, false) AS is_late FROM w
"""


def late_event_flags(spark: SparkSession, folder: str, delay_ms: int = LATE_DELAY_MS) -> DataFrame:
    """Flag clicks behind a watermark tolerating ``delay_ms`` of disorder; none dropped."""
    views = page_views(spark, folder).select("seq", "ts_ms", "recv_ms")
    return with_watermark_ms(views, delay_ms).select("seq", "ts_ms", "wm_ms", "is_late")


LATE_EVENT_REPORT_SQL = f"""
WITH w AS (
  SELECT stream, recv_ms, ts_ms,
         max(ts_ms) OVER (ORDER BY recv_ms, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
           - {LATE_DELAY_MS} - 1 AS wm_ms
  FROM page_views
), f AS (SELECT *, coalesce(ts_ms <= wm_ms, false) AS is_late FROM w)
SELECT stream, recv_ms - recv_ms % {HOUR_MS} AS hour_start_ms, count(*) AS rows,
       count(*) FILTER (WHERE is_late) AS late_rows,
       max(wm_ms - ts_ms) FILTER (WHERE is_late) AS max_behind_ms
FROM f GROUP BY 1, 2
"""


def late_event_report(spark: SparkSession, folder: str, delay_ms: int = LATE_DELAY_MS) -> DataFrame:
    """Per feed and arrival hour: rows, late rows and how far the latest was behind."""
    views = page_views(spark, folder).select("seq", "ts_ms", "recv_ms", "stream")
    flagged = with_watermark_ms(views, delay_ms)
    hour = F.col("recv_ms") - F.pmod(F.col("recv_ms"), F.lit(HOUR_MS))
    return flagged.groupBy("stream", hour.alias("hour_start_ms")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("is_late"), 1)).alias("late_rows"),
        F.max(F.when(F.col("is_late"), F.col("wm_ms") - F.col("ts_ms"))).alias("max_behind_ms"),
    )


UNION_WATERMARK_SQL = f"""
WITH w AS (
  SELECT seq, stream, ts_ms,
         max(CASE WHEN stream = '{EDGE_A}' THEN ts_ms END) OVER p AS a,
         max(CASE WHEN stream = '{EDGE_B}' THEN ts_ms END) OVER p AS b
  FROM page_views
  WINDOW p AS (ORDER BY recv_ms, seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT seq, stream, ts_ms, CASE WHEN a IS NOT NULL AND b IS NOT NULL THEN least(a, b) - 1 END AS union_wm_ms
FROM w
"""


def union_watermark(spark: SparkSession, folder: str) -> DataFrame:
    """Per click of the two merged feeds, the combined zero-disorder watermark.

    It is the smaller of the two feeds' watermarks, null until both feeds have
    had a row, so a silent feed holds it back.
    """
    views = page_views(spark, folder).select("seq", "ts_ms", "recv_ms", "stream")
    seen = global_(
        views,
        [
            prefix.running_max("_a", F.when(F.col("stream") == EDGE_A, F.col("ts_ms")), inclusive=False),
            prefix.running_max("_b", F.when(F.col("stream") == EDGE_B, F.col("ts_ms")), inclusive=False),
        ],
    )
    both = F.col("_a").isNotNull() & F.col("_b").isNotNull()
    return seen.select(
        "seq", "stream", "ts_ms", F.when(both, F.least("_a", "_b") - F.lit(1)).alias("union_wm_ms")
    )


QUANTILES = (0.5, 0.9, 0.99, 0.999)
QUANTILE_ACCURACY = 10_000


def approx_lateness_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Quantiles of arrival delay (recv_ms - ts_ms) per feed, to choose watermark delays.

    ``percentile_approx`` keeps a bounded sketch per task and merges them; with
    accuracy 10,000 a reported value's rank is within 0.0001 n of the target.
    """
    views = page_views(spark, folder).select("stream", (F.col("recv_ms") - F.col("ts_ms")).alias("d"))
    q = views.groupBy("stream").agg(
        F.percentile_approx("d", list(QUANTILES), QUANTILE_ACCURACY).alias("_v")
    )
    qs = F.array(*[F.lit(x) for x in QUANTILES])
    return q.select(
        "stream", F.explode(F.arrays_zip(qs.alias("q"), F.col("_v").alias("delay_ms"))).alias("z")
    ).select("stream", F.col("z.q").alias("q"), F.col("z.delay_ms").cast("bigint").alias("delay_ms"))
