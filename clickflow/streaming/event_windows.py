"""Counts per event-time window: corrected when late clicks arrive, or published once when a window is complete."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.functions.time import event_ts, window_start
from clickflow.session import run_dir
from clickflow.sources.tables import PAGE_VIEWS, stream_table
from clickflow.streaming.jobs import _finish, end_of_input
from clickflow.streaming.runner import read_batches, use_rocksdb_state, write_batch

WINDOW_COUNTS = "window_start_ms bigint, window_end_ms bigint, url string, views bigint, late boolean"


def run_corrected_window_counts(spark, source, out, size_ms=10_000, delay_ms=2000, max_files=None, trigger_s=None):
    """Views per URL and window; a late click corrects the count of its window, however late it is.

    Each micro-batch appends the windows whose counts it changed; ``late`` marks
    those that had ended ``delay_ms`` before the latest click of earlier batches.
    The windows are plain numbers, so the watermark reports progress but drops no row.
    """
    use_rocksdb_state(spark)
    views = stream_table(spark, source, "page_views", max_files).select("url", "ts_ms", event_ts("ts_ms").alias("event_ts"))
    start = window_start("ts_ms", size_ms).alias("window_start_ms")
    counts = views.withWatermark("event_ts", f"{delay_ms} milliseconds").groupBy(start, "url").agg(
        F.count(F.lit(1)).alias("views"), F.max("ts_ms").alias("_latest")
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        reached = read_batches(spark, f"{out}/latest", "ts_ms bigint").agg(F.max("ts_ms")).first()[0]
        end = F.col("window_start_ms") + size_ms
        late = F.coalesce(end <= F.lit(reached).cast("long") - delay_ms, F.lit(False))
        rows = batch.select("window_start_ms", end.alias("window_end_ms"), "url", "views", late.alias("late"), "_latest").persist()
        try:
            write_batch(rows.drop("_latest"), f"{out}/counts", batch_id)
            write_batch(rows.agg(F.max("_latest").alias("ts_ms")), f"{out}/latest", batch_id)
        finally:
            rows.unpersist()

    return _finish(counts.writeStream.outputMode("update").foreachBatch(publish), out, trigger_s)


def corrected_counts(spark: SparkSession, out: str) -> DataFrame:
    """The counts as they stand now. A count only grows, so the largest is the latest."""
    counts = read_batches(spark, f"{out}/counts", WINDOW_COUNTS)
    return counts.groupBy("window_start_ms", "window_end_ms", "url").agg(F.max("views").alias("views"))


def url_window_count(spark: SparkSession, folder: str) -> DataFrame:
    """Views per URL in each 10-second window after all clicks in ``folder``, read as a stream."""
    out = run_dir(spark, "url_window_count")
    run_corrected_window_counts(spark, folder, out)
    return corrected_counts(spark, out)


FEEDS = ("edge-a", "edge-b")


def run_complete_hours(spark, source, control, out, max_files=None, trigger_s=None):
    """Append each hour's views to ``out/table`` once both feeds have passed the hour.

    Each feed has a watermark of its own and the smaller one counts, so a silent
    feed keeps hours open. ``control`` is a folder of files like those of
    ``page_views``; a far-away click of both feeds there ends the input. A run
    that ends by itself appends the combined watermark of each of its
    micro-batches to ``out/progress``.
    """
    use_rocksdb_state(spark)
    spark.conf.set("spark.sql.streaming.multipleWatermarkPolicy", "min")
    marks = spark.readStream.schema(PAGE_VIEWS).option("recursiveFileLookup", "true").parquet(control)
    clicks = stream_table(spark, source, "page_views", max_files).unionByName(marks)
    feeds = [
        clicks.where((F.col("stream") == feed) | (F.col("stream") == "")).select(
            event_ts("ts_ms").alias("event_ts"), F.col("stream")
        ).withWatermark("event_ts", "0 seconds")
        for feed in FEEDS
    ]
    hours = feeds[0].unionByName(feeds[1]).groupBy(F.window("event_ts", "1 hour")).agg(F.count(F.lit(1)).alias("views"))
    counted = hours.select(F.unix_millis("window.start").alias("hour_start_ms"), "views")
    writer = counted.writeStream.outputMode("append").format("parquet").option("path", f"{out}/table")
    if trigger_s:
        return _finish(writer, out, trigger_s)
    query = writer.option("checkpointLocation", f"{out}/checkpoint").trigger(availableNow=True).start()
    query.awaitTermination()
    told = [(p["batchId"], p["eventTime"]["watermark"]) for p in query.recentProgress if "watermark" in p["eventTime"]]
    reported = spark.createDataFrame(told, "batch bigint, at string")
    reported.select("batch", F.unix_millis(F.to_timestamp("at")).alias("watermark_ms")).write.mode("append").parquet(f"{out}/progress")
    return None


def complete_hour_views(spark: SparkSession, folder: str) -> DataFrame:
    """Every hour's views, each published once; the end of the input closes the hours still open."""
    out = run_dir(spark, "complete_hour_views")
    control = f"{out}/control"
    spark.createDataFrame([], PAGE_VIEWS).write.parquet(f"{control}/start")
    run_complete_hours(spark, folder, control, out)
    end_of_input(spark, control, "end")
    run_complete_hours(spark, folder, control, out)
    return spark.read.parquet(f"{out}/table").select("hour_start_ms", "views")
