"""Structured Streaming jobs over the click tables.

Every job has two entry points:

* ``run_<job>(spark, source, out, ...)`` reads ``source`` (a folder of
  Parquet files, each new file being new input) as a stream, keeps its
  checkpoint under ``out/checkpoint`` and writes under ``out``. Calling it
  again with the same ``out`` resumes from the checkpoint: nothing is lost
  or repeated.
* ``<job>(spark, folder)`` runs the job once over the tables in ``folder``
  into a fresh work folder and returns the resulting table.

Queries run with an ``availableNow`` trigger; ``trigger_s`` gives a
long-running query with that micro-batch interval instead.
"""

from __future__ import annotations

import time
from functools import reduce

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from clickflow.operators import prefix
from clickflow.operators.asof import rule_in_force as attach_rule
from clickflow.operators.ingest import parse_clicks, rejected_lines, valid_clicks
from clickflow.operators.profile import ProfileTable
from clickflow.operators.running import ARRIVAL, arrival_order, keyed, max_by_earliest
from clickflow.operators.shape import route
from clickflow.functions.text import render_click, tokenize
from clickflow.functions.time import event_ts
from clickflow.session import run_dir, ship_package, write_differences
from clickflow.sources.tables import PAGE_VIEWS, read_table, stream_table, stream_text
from clickflow.streaming import processors as P
from clickflow.streaming.runner import (
    drain,
    kept,
    read_batches,
    read_latest_batch,
    use_rocksdb_state,
    wait_caught_up,
    write_batch,
)

VIEW_COLUMNS = ["seq", "event_uid", "user_name", "url", "ts_ms", "recv_ms", "stream"]

# The leader after the last click in arrival order: the final state of the
# streaming leader board (DuckDB, over the same tables).
FINAL_LEADER_SQL = """
WITH c AS (
  SELECT user_name, count(*) AS n, max({'r': recv_ms, 's': seq}) AS last FROM page_views GROUP BY user_name
)
SELECT b.u AS leader_user, b.n AS leader_count
FROM (SELECT max({'n': n, 'r': last.r, 's': last.s, 'u': user_name}) AS b FROM c)
"""
FIRST_USER = "mirelo"
SECOND_USER = "Tavi"


def _views(spark: SparkSession, source: str, max_files: int | None) -> DataFrame:
    return stream_table(spark, source, "page_views", max_files)


def _finish(writer, out: str, trigger_s: int | None):
    writer = writer.option("checkpointLocation", f"{out}/checkpoint")
    if trigger_s:
        return writer.trigger(processingTime=f"{trigger_s} seconds").start()
    drain(writer)
    return None


def _run_processing_time(writer, out: str, trigger_s: int | None, linger_s: float | None = 0):
    """Run a query whose state lives in processing time.

    Such a query keeps scheduling batches for its timers and TTLs, so it is
    not drained: it runs on a processing-time trigger, and unless
    ``linger_s`` is None it is stopped once the available input is processed
    and ``linger_s`` more seconds have passed (letting due timers fire).
    """
    query = (
        writer.option("checkpointLocation", f"{out}/checkpoint")
        .trigger(processingTime=f"{trigger_s or 1} seconds")
        .start()
    )
    if linger_s is None:
        return query
    try:
        wait_caught_up(query)
        if linger_s:
            time.sleep(linger_s)
            wait_caught_up(query)
    finally:
        query.stop()
    return None


# --------------------------------------------------------------------------- per-row keyed state

# Hash buckets of a key for stateful processors that keep per-key state in a
# map. The Python state runner has a fixed cost per grouping key and
# micro-batch; grouping by bucket pays it once per bucket instead of once per
# user, word or event id. The state is keyed by bucket, so the number must
# stay the same for a checkpoint; it also bounds the parallelism of the
# stateful stage, so a large deployment starting a new checkpoint raises it.
KEY_BUCKETS = 256


def _key_bucket(df: DataFrame, column: str, key_buckets: int | None) -> GroupedData:
    """``df`` grouped by a hash bucket of ``column``."""
    n = key_buckets or KEY_BUCKETS
    return df.withColumn("_key_bucket", F.pmod(F.xxhash64(column), F.lit(n))).groupBy("_key_bucket")


def run_running_user_count(spark, source, out, max_files=None, trigger_s=None, key_buckets=None):
    """Per-user running click counts, one output row per input click.

    Counters live in map state under hash buckets of the user name (see
    :func:`_key_bucket`)."""
    use_rocksdb_state(spark)
    ship_package(spark)
    views = _views(spark, source, max_files).select("seq", "user_name", "recv_ms")
    counted = _key_bucket(views, "user_name", key_buckets).transformWithStateInPandas(
        statefulProcessor=P.RunningCount("user_name", ["recv_ms", "seq"], ["seq"]),
        outputStructType="seq bigint, user_name string, running_count bigint",
        outputMode="Append",
        timeMode="None",
    )
    writer = counted.writeStream.format("parquet").option("path", f"{out}/table")
    return _finish(writer, out, trigger_s)


def stream_running_user_count(spark: SparkSession, folder: str) -> DataFrame:
    out = run_dir(spark, "stream_running_user_count")
    run_running_user_count(spark, folder, out)
    return spark.read.parquet(f"{out}/table").select("seq", "user_name", "running_count")


def run_every_nth_average(spark, source, out, n=5, max_files=None, trigger_s=None):
    """Each user's truncated mean event time on every n-th click."""
    use_rocksdb_state(spark)
    ship_package(spark)
    views = _views(spark, source, max_files).select("seq", "user_name", "ts_ms", "recv_ms")
    averaged = views.groupBy("user_name").transformWithStateInPandas(
        statefulProcessor=P.EveryNthAverage(n),
        outputStructType="user_name string, n bigint, seq bigint, avg_ts_ms bigint",
        outputMode="Append",
        timeMode="None",
    )
    writer = averaged.writeStream.format("parquet").option("path", f"{out}/table")
    return _finish(writer, out, trigger_s)


def stream_every_nth_average(spark: SparkSession, folder: str) -> DataFrame:
    out = run_dir(spark, "stream_every_nth_average")
    run_every_nth_average(spark, folder, out)
    return spark.read.parquet(f"{out}/table").select("user_name", "n", "seq", "avg_ts_ms")


def run_dedupe_views(spark, source, out, max_files=None, trigger_s=None, key_buckets=None):
    """Pass on only the first delivery of each client event id.

    A streaming aggregation keeps each id's first delivery, with the time of the
    micro-batch that brought it. A micro-batch's changes hold every id that it
    touched; those whose first delivery came with it are new. Spark spreads the
    ids itself, so ``key_buckets`` makes no difference here.
    """
    use_rocksdb_state(spark)
    rest = [c for c in VIEW_COLUMNS if c not in ("event_uid", "recv_ms", "seq")]
    views = _views(spark, source, max_files).withColumn("batch_time", F.current_timestamp())
    delivery = F.struct("batch_time", F.isnull("recv_ms").alias("undated"), "recv_ms", "seq", *rest)
    firsts = views.groupBy("event_uid").agg(F.min(delivery).alias("first"))
    fresh = firsts.where(F.col("first.batch_time") == F.current_timestamp()).select(
        *[F.col(c if c == "event_uid" else f"first.{c}").alias(c) for c in VIEW_COLUMNS]
    )
    writer = fresh.writeStream.outputMode("update").foreachBatch(
        lambda batch, batch_id: write_batch(batch, f"{out}/table", batch_id)
    )
    return _finish(writer, out, trigger_s)


def stream_dedupe_views(spark: SparkSession, folder: str) -> DataFrame:
    out = run_dir(spark, "stream_dedupe_views")
    run_dedupe_views(spark, folder, out)
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in PAGE_VIEWS)
    return read_batches(spark, f"{out}/table", schema).select(*VIEW_COLUMNS)


def run_word_count(spark, source, out, max_files=None, trigger_s=None, key_buckets=None):
    """Running token counts over text lines arriving as a stream.

    ``source`` holds Parquet files of ``line_id, line``. Tokens are split out
    statelessly; only the per-word counter is state, kept in map state under
    hash buckets of the word (see :func:`_key_bucket`).
    """
    lines = stream_table(spark, source, "word_lines", max_files)
    return count_tokens(lines, out, trigger_s, key_buckets)


def count_tokens(lines: DataFrame, out: str, trigger_s=None, key_buckets=None):
    """Running token counts over any stream with ``line_id`` and ``line``, in ascending ``line_id``."""
    use_rocksdb_state(lines.sparkSession)
    ship_package(lines.sparkSession)
    tokens = lines.select("line_id", F.posexplode(tokenize("line")).alias("pos", "word")).select(
        "line_id", (F.col("pos") + 1).cast("int").alias("pos"), "word"
    )
    counted = _key_bucket(tokens, "word", key_buckets).transformWithStateInPandas(
        statefulProcessor=P.RunningCount("word", ["line_id", "pos"], ["line_id", "pos"]),
        outputStructType="line_id bigint, pos int, word string, running_count bigint",
        outputMode="Append",
        timeMode="None",
    )
    writer = counted.writeStream.format("parquet").option("path", f"{out}/table")
    return _finish(writer, out, trigger_s)


def stream_word_count(spark: SparkSession, folder: str) -> DataFrame:
    out = run_dir(spark, "stream_word_count")
    run_word_count(spark, folder, out)
    return spark.read.parquet(f"{out}/table").select("line_id", "pos", "word", "running_count")


def bounded_text_word_count(spark: SparkSession, source: str, out: str) -> DataFrame:
    """Running token counts over the text files in ``source``, as a stream that ends once all are read.

    Each text line is a JSON object with ``line_id`` and ``line``, so no
    character of a line can split it.
    """
    records = stream_text(spark, source).select(F.from_json("value", "line_id bigint, line string").alias("r"))
    count_tokens(records.select("r.*"), out)
    return spark.read.parquet(f"{out}/table").select("line_id", "pos", "word", "running_count")


# --------------------------------------------------------------------------- aggregations + foreachBatch


def run_running_maxima(spark, source, out, max_files=None, trigger_s=None):
    """After each click, the user's largest event time so far and the click that holds it.

    A batch is scanned on its own, spread over ranges of arrival time, and
    joined with each user's first and best click from the batches before,
    which are kept as one row per user. ``out/table`` has both results side by side,
    ``out/labelled`` one row for each, labelled ``max:`` and ``maxBy:``.
    """
    views = _views(spark, source, max_files).select("seq", "user_name", "url", "ts_ms", "recv_ms")
    state = f"{out}/checkpoint-users"
    best = max_by_earliest("ts_ms", ARRIVAL, ["seq", "url"])

    def publish(batch: DataFrame, batch_id: int) -> None:
        with kept(batch) as batch:
            users = batch.groupBy("user_name").agg(
                F.min(F.struct("recv_ms", "seq", "url")).alias("first"), F.max(best).alias("best")
            )
            earlier = read_latest_batch(batch.sparkSession, state, before=batch_id)
            if earlier is None:
                earlier = users.where("false")
            scanned = keyed(batch, [prefix.first_in_order("_first", ARRIVAL, F.col("url")), prefix.running_max("_best", best)])
            top = F.greatest("best", "_best")
            rows = scanned.join(earlier, "user_name", "left").select(
                "seq",
                "user_name",
                F.when(F.col("first").isNull(), F.col("_first")).otherwise(F.col("first.url")).alias("first_url"),
                top["m"].alias("max_ts_ms"),
                top["seq"].alias("max_seq"),
                top["url"].alias("max_url"),
            )
            with kept(rows) as rows:
                write_batch(rows, f"{out}/table", batch_id)
                result = lambda label, url: F.struct(F.lit(label).alias("label"), F.col(url).alias("url"))
                labelled = rows.select(
                    F.explode(F.array(result("max:", "first_url"), result("maxBy:", "max_url"))).alias("r"),
                    "seq", "user_name", "max_ts_ms",
                )
                write_batch(labelled.select("r.label", "seq", "user_name", "r.url", "max_ts_ms"), f"{out}/labelled", batch_id)
            merged = earlier.unionByName(users).groupBy("user_name").agg(F.min("first").alias("first"), F.max("best").alias("best"))
            write_batch(merged, state, batch_id)

    return _finish(views.writeStream.foreachBatch(publish), out, trigger_s)


MAXIMA_SCHEMA = "seq bigint, user_name string, first_url string, max_ts_ms bigint, max_seq bigint, max_url string"


def stream_running_maxima(spark: SparkSession, folder: str) -> DataFrame:
    out = run_dir(spark, "stream_running_maxima")
    run_running_maxima(spark, folder, out)
    return read_batches(spark, f"{out}/table", MAXIMA_SCHEMA)


def run_topic_url_counts(spark, source, out, topics=("clicks", "clicks-retry"), max_files=None, trigger_s=None):
    """Count views per URL over the messages of several topics and publish every changed count.

    ``out/output`` gets the changed counts of each batch, ``out/quarantine``
    the messages that do not parse. Both queries resume from their own
    checkpoints.
    """
    use_rocksdb_state(spark)
    streams = [stream_table(spark, source, "click_lines", max_files).where(F.col("topic") == t) for t in topics]
    parsed = parse_clicks(reduce(DataFrame.unionByName, streams).select("line_id", "value"))
    invalid = rejected_lines(parsed).writeStream.format("parquet").option("path", f"{out}/quarantine")
    counts = valid_clicks(parsed).groupBy("url").agg(F.count(F.lit(1)).alias("views"))
    changed = counts.writeStream.outputMode("update").foreachBatch(
        lambda batch, batch_id: write_batch(batch, f"{out}/output", batch_id)
    )
    return _finish(invalid, f"{out}/invalid", trigger_s), _finish(changed, out, trigger_s)


def topic_url_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Each URL's last published count; counts only grow, so it is the largest."""
    out = run_dir(spark, "topic_url_counts")
    run_topic_url_counts(spark, folder, out)
    return read_batches(spark, f"{out}/output", "url string, views bigint").groupBy("url").agg(F.max("views").alias("views"))


def run_most_active_user(spark, source, out, max_files=None, trigger_s=None):
    """Leader board of one: the user with most clicks so far.

    A streaming aggregation keeps each user's count and last arrival and
    emits only the users a batch changed (update mode); since counts only
    grow, the new leader is the larger of the previous leader and the best
    changed user. Each batch's leader is written to its own folder.
    """
    use_rocksdb_state(spark)
    views = _views(spark, source, max_files).select("seq", "user_name", "recv_ms")
    per_user = views.groupBy("user_name").agg(
        F.count(F.lit(1)).alias("n"), F.max(F.struct("recv_ms", "seq")).alias("last")
    )
    table = f"{out}/leader"

    def publish(batch: DataFrame, batch_id: int) -> None:
        best = batch.select(
            F.struct(F.col("n"), F.col("last.recv_ms"), F.col("last.seq"), F.col("user_name")).alias("b")
        )
        previous = read_latest_batch(spark, table, before=batch_id)
        if previous is not None:
            best = best.unionByName(
                previous.select(
                    F.struct(
                        F.col("leader_count").alias("n"),
                        F.col("recv_ms"),
                        F.col("seq"),
                        F.col("leader_user").alias("user_name"),
                    ).alias("b")
                )
            )
        leader = best.agg(F.max("b").alias("b")).where(F.col("b").isNotNull()).select(
            F.col("b.n").alias("leader_count"),
            F.col("b.recv_ms").alias("recv_ms"),
            F.col("b.seq").alias("seq"),
            F.col("b.user_name").alias("leader_user"),
        )
        write_batch(leader.coalesce(1), table, batch_id)

    writer = per_user.writeStream.outputMode("update").foreachBatch(publish)
    return _finish(writer, out, trigger_s)


def stream_most_active_user(spark: SparkSession, folder: str) -> DataFrame:
    out = run_dir(spark, "stream_most_active_user")
    run_most_active_user(spark, folder, out)
    latest = read_latest_batch(spark, f"{out}/leader")
    return latest.select("leader_user", "leader_count")


def run_route_side_outputs(spark, source, out, max_files=None, trigger_s=None):
    """Route clicks to two user side outputs and a main output from one read.

    Each micro-batch is cached once and written to three sinks, one per
    route, each in a folder keyed by batch id.
    """
    views = _views(spark, source, max_files).select("seq", "user_name", "url", "ts_ms")
    user = F.col("user_name")
    routed = route(
        views.withColumn("event_ts", event_ts()),
        [("a", user == F.lit(FIRST_USER)), ("b", user == F.lit(SECOND_USER))],
    ).select("route", "seq", "user_name", "url", "ts_ms")

    def write_routes(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for name in ("a", "b", "main"):
                write_batch(batch.where(F.col("route") == name), f"{out}/{name}", batch_id)
        finally:
            batch.unpersist()

    writer = routed.writeStream.foreachBatch(write_routes)
    return _finish(writer, out, trigger_s)


def stream_route_side_outputs(spark: SparkSession, folder: str) -> DataFrame:
    out = run_dir(spark, "stream_route_side_outputs")
    run_route_side_outputs(spark, folder, out)
    schema = "route string, seq bigint, user_name string, url string, ts_ms bigint"
    parts = [read_batches(spark, f"{out}/{name}", schema) for name in ("a", "b", "main")]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).select(
        "route", "seq", "user_name", "url", "ts_ms"
    )


def run_user_profile_upsert(spark, source, out, max_files=None, trigger_s=None):
    """Merge each micro-batch's per-user figures into the profile table.

    The table records merged batches, so a batch replayed after a
    restart does not change the table a second time.
    """
    views = _views(spark, source, max_files).select(*VIEW_COLUMNS)
    table = ProfileTable(spark, f"{out}/profiles")

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.merge(f"batch-{batch_id}", batch)

    writer = views.writeStream.foreachBatch(merge)
    return _finish(writer, out, trigger_s)


def stream_user_profile_upsert(spark: SparkSession, folder: str) -> DataFrame:
    out = run_dir(spark, "stream_user_profile_upsert")
    run_user_profile_upsert(spark, folder, out)
    return ProfileTable(spark, f"{out}/profiles").current()


def run_top_n_users(spark, source, out, size_ms=3_600_000, n=3, max_files=None, trigger_s=None):
    """Top users per event-time window, kept current as clicks arrive.

    No row is dropped as late, so the counts per (window, user) are a
    streaming aggregation in update mode: a batch sees only the counts it
    changed. Counts never decrease, so a window's new top N lies within its
    previous top N and the users whose counts just changed; only the windows
    a batch touched are re-ranked, with the same SQL as the batch job, and
    the whole ranking is published per batch id.
    """
    use_rocksdb_state(spark)
    views = _views(spark, source, max_files).select("ts_ms", "user_name")
    start = (F.col("ts_ms") - F.pmod(F.col("ts_ms"), F.lit(size_ms))).alias("window_start_ms")
    counts = views.groupBy(start, "user_name").agg(F.count(F.lit(1)).alias("clicks"))
    sql = (
        "SELECT window_start_ms, rank, user_name, clicks FROM ("
        " SELECT window_start_ms, user_name, clicks,"
        " CAST(row_number() OVER (PARTITION BY window_start_ms ORDER BY clicks DESC, user_name) AS INT) AS rank"
        " FROM {counts}) WHERE rank <= " + str(int(n))
    )
    table = f"{out}/ranking"
    columns = ["window_start_ms", "rank", "user_name", "clicks"]

    def publish(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        changed = batch.select("window_start_ms", "user_name", "clicks")
        previous = read_latest_batch(session, table, before=batch_id)
        if previous is None:
            write_batch(session.sql(sql, counts=changed), table, batch_id)
            return
        touched = changed.select("window_start_ms").distinct()
        candidates = (
            changed.unionByName(
                previous.join(touched, "window_start_ms", "left_semi").select(
                    "window_start_ms", "user_name", "clicks"
                )
            )
            .groupBy("window_start_ms", "user_name")
            .agg(F.max("clicks").alias("clicks"))
        )
        untouched = previous.join(touched, "window_start_ms", "left_anti").select(*columns)
        write_batch(session.sql(sql, counts=candidates).select(*columns).unionByName(untouched), table, batch_id)

    writer = counts.writeStream.outputMode("update").foreachBatch(publish)
    return _finish(writer, out, trigger_s)


def stream_top_n_users(spark: SparkSession, folder: str) -> DataFrame:
    out = run_dir(spark, "stream_top_n_users")
    run_top_n_users(spark, folder, out)
    return read_latest_batch(spark, f"{out}/ranking").select("window_start_ms", "rank", "user_name", "clicks")


def run_url_window_count(spark, source, control, out, size_ms=10_000, delay="2 seconds", max_files=None, trigger_s=None):
    """Views per URL in tumbling windows, each window appended once after it
    closes behind the watermark.

    ``control`` is a second input folder of the same schema: an end-of-input
    marker far in the future written there advances the watermark so the
    last open windows are flushed; the marker's own window never closes.
    """
    use_rocksdb_state(spark)
    schema = _views(spark, source, max_files).schema
    data = _views(spark, source, max_files)
    marks = spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(control)
    clicks = data.unionByName(marks).select("url", event_ts("ts_ms").alias("event_ts"))
    counted = (
        clicks.withWatermark("event_ts", delay)
        .groupBy(F.window("event_ts", f"{size_ms} milliseconds"), "url")
        .agg(F.count(F.lit(1)).alias("views"))
        .select(
            F.unix_millis(F.col("window.start")).alias("window_start_ms"),
            F.unix_millis(F.col("window.end")).alias("window_end_ms"),
            "url",
            "views",
        )
    )
    writer = counted.writeStream.outputMode("append").format("parquet").option("path", f"{out}/table")
    return _finish(writer, out, trigger_s)


END_MARK_TS_MS = 253_402_300_799_000  # 9999-12-31 23:59:59 UTC


def end_of_input(spark: SparkSession, control: str, batch: str) -> None:
    """Write an end-of-input marker into ``control`` (a folder of this job)."""
    mark = spark.createDataFrame(
        [(-1, "end-of-input", "", None, END_MARK_TS_MS, END_MARK_TS_MS, "")],
        "seq bigint, event_uid string, user_name string, url string, ts_ms bigint, recv_ms bigint, stream string",
    )
    mark.write.mode("errorifexists").parquet(f"{control}/{batch}")


def flush_url_windows(spark: SparkSession, source: str, control: str, out: str) -> None:
    """Close every open window once the input has ended.

    The marker moves the watermark past all data; the query then runs one
    more (empty) micro-batch that emits every window behind the watermark.
    """
    end_of_input(spark, control, "end")
    run_url_window_count(spark, source, control, out)


def stream_url_window_count(spark: SparkSession, folder: str) -> DataFrame:
    out = run_dir(spark, "stream_url_window_count")
    control = f"{out}/control"
    spark.createDataFrame([], _views(spark, folder, None).schema).write.parquet(f"{control}/start")
    run_url_window_count(spark, folder, control, out)
    flush_url_windows(spark, folder, control, out)
    return spark.read.parquet(f"{out}/table").select("window_start_ms", "window_end_ms", "url", "views")


# --------------------------------------------------------------------------- topic jobs


def _click_topic(spark: SparkSession, source: str, max_files: int | None) -> DataFrame:
    return stream_table(spark, source, "click_lines", max_files).where(F.col("topic") == "clicks")


def run_click_topic_landing(spark, source, out, max_files=None, trigger_s=None):
    """Land every message of the clicks topic unchanged, exactly once.

    The file sink commits each batch with the offsets in the checkpoint, so
    a restart neither loses nor repeats a message.
    """
    landed = _click_topic(spark, source, max_files).select("kafka_partition", "kafka_offset", "ingest_ts", "value")
    writer = landed.writeStream.format("parquet").option("path", f"{out}/table")
    return _finish(writer, out, trigger_s)


def click_topic_landing(spark: SparkSession, folder: str) -> DataFrame:
    out = run_dir(spark, "click_topic_landing")
    run_click_topic_landing(spark, folder, out)
    return spark.read.parquet(f"{out}/table").select("kafka_partition", "kafka_offset", "ingest_ts", "value")


def run_click_topic_etl(spark, source, out, max_files=None, trigger_s=None):
    """Read raw click lines, parse, and write each click's rendered text.

    Valid messages go to the output (``line_id``, ``value``), unparsable ones
    to a quarantine (``line_id``, ``value``); both are written per batch id.
    """
    lines = _click_topic(spark, source, max_files).select("line_id", "value")

    def write(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_clicks(batch).persist()
        try:
            write_batch(valid_clicks(parsed).select("line_id", render_click().alias("value")), f"{out}/output", batch_id)
            write_batch(rejected_lines(parsed), f"{out}/quarantine", batch_id)
        finally:
            parsed.unpersist()

    writer = lines.writeStream.foreachBatch(write)
    return _finish(writer, out, trigger_s)


def click_topic_etl(spark: SparkSession, folder: str) -> DataFrame:
    out = run_dir(spark, "click_topic_etl")
    run_click_topic_etl(spark, folder, out)
    return read_batches(spark, f"{out}/output", "line_id bigint, value string").select("line_id", "value")


# --------------------------------------------------------------------------- pattern matching


def run_pattern_match(spark, source, rules_source, out, max_files=None, trigger_s=10):
    """Streaming two-step pattern detection with checkpointed per-user state.

    A micro-batch is scanned on its own, spread over ranges of time, and each
    user's first action in it follows the user's last one from the batches before,
    which is kept as one row per user and batch id. The (previous, current) pairs are
    matched against the rule in force, re-reading the rules table so rule
    changes apply. Matches are appended per batch id.
    """
    actions = stream_table(spark, source, "user_actions", max_files).select("action_seq", "user_id", "action", "ts_ms")
    state = f"{out}/checkpoint-users"
    order = F.struct(F.isnull("ts_ms").alias("undated"), "ts_ms", "action_seq", "action")

    def match(batch: DataFrame, batch_id: int) -> None:
        rules = read_table(spark, rules_source, "behavior_rules").select("rule_id", "valid_from_ms", "action1", "action2")
        with kept(batch.dropDuplicates(["action_seq"])) as batch:
            users = batch.groupBy("user_id").agg(F.max(order).alias("last"))
            earlier = read_latest_batch(batch.sparkSession, state, before=batch_id)
            if earlier is None:
                earlier = users.where("false")
            known = earlier.select(F.col("user_id").alias("_user"), F.struct("last.action_seq", "last.action").alias("_last"))
            # A copy of the last action may come with the next micro-batch.
            fresh = batch.join(known, F.col("user_id").eqNullSafe(F.col("_user")), "left").where(
                F.coalesce(F.col("action_seq") != F.col("_last.action_seq"), F.lit(True))
            )
            previous = prefix.previous_row("_before", ("_time", "action_seq"), F.struct("action_seq", "action"))
            scanned = arrival_order(fresh, [previous], "user_id", ("ts_ms", "action_seq"))
            pairs = scanned.withColumn("_previous", F.coalesce("_before", "_last")).where("_previous IS NOT NULL")
            with_rule = attach_rule(pairs, rules, "ts_ms", ["action1", "action2"], row_id="action_seq")
            found = with_rule.where(
                (F.col("action1") == F.col("_previous.action")) & (F.col("action2") == F.col("action"))
            ).select(
                "user_id", "action_seq", F.col("_previous.action_seq").alias("prev_action_seq"), "rule_id", "action1", "action2"
            )
            write_batch(found, f"{out}/matches", batch_id)
            merged = earlier.unionByName(users).groupBy("user_id").agg(F.max("last").alias("last"))
            write_batch(merged, state, batch_id)

    return _finish(actions.writeStream.foreachBatch(match), out, trigger_s)


MATCH_SCHEMA = "user_id string, action_seq bigint, prev_action_seq bigint, rule_id bigint, action1 string, action2 string"


def resumable_pattern_match(spark: SparkSession, folder: str) -> DataFrame:
    out = run_dir(spark, "resumable_pattern_match")
    run_pattern_match(spark, folder, folder, out, trigger_s=None)
    return read_batches(spark, f"{out}/matches", MATCH_SCHEMA).select(
        "user_id", "action_seq", "prev_action_seq", "rule_id", "action1", "action2"
    )


# --------------------------------------------------------------------------- stream-stream join


def run_window_join(spark, source, out, size_ms=5000, delay="0 seconds", max_files=None, trigger_s=None):
    """Join page views and user actions per user within tumbling windows.

    Both sides carry a watermark with zero tolerated disorder; the window
    equality lets Spark drop join state once the watermark passes a window.
    """
    use_rocksdb_state(spark)
    views = _views(spark, source, max_files).select("seq", "user_name", "ts_ms")
    actions = stream_table(spark, source, "user_actions", max_files).select("action_seq", "user_id", "action", "ts_ms")
    seconds = f"{size_ms} milliseconds"
    v = (
        views.withColumn("v_ts", event_ts("ts_ms"))
        .withWatermark("v_ts", delay)
        .select("seq", "user_name", F.col("ts_ms").alias("view_ts_ms"), "v_ts", F.window("v_ts", seconds).alias("vw"))
    )
    a = (
        actions.withColumn("a_ts", event_ts("ts_ms"))
        .withWatermark("a_ts", delay)
        .select("action_seq", "user_id", "action", F.col("ts_ms").alias("action_ts_ms"), "a_ts", F.window("a_ts", seconds).alias("aw"))
    )
    joined = v.join(a, (F.col("user_name") == F.col("user_id")) & (F.col("vw") == F.col("aw")), "inner").select(
        F.unix_millis(F.col("vw.start")).alias("window_start_ms"),
        "user_name",
        "seq",
        "view_ts_ms",
        "action_seq",
        "action",
        "action_ts_ms",
    )
    writer = joined.writeStream.format("parquet").option("path", f"{out}/table")
    return _finish(writer, out, trigger_s)


def stream_window_join(spark: SparkSession, folder: str) -> DataFrame:
    out = run_dir(spark, "stream_window_join")
    run_window_join(spark, folder, out)
    return spark.read.parquet(f"{out}/table")


# --------------------------------------------------------------------------- timers and TTL


def run_delayed_followup(spark, source, out, delay_ms=5000, max_files=None, trigger_s=1, run_s=None):
    """Arrival notices with one follow-up per user ``delay_ms`` of wall-clock
    processing time later (processing-time timers).

    Timers only fire while the query runs, so it runs with a processing-time
    trigger; ``run_s`` stops it after that many seconds (None: keep running).
    """
    use_rocksdb_state(spark)
    ship_package(spark)
    views = _views(spark, source, max_files).select("seq", "user_name")
    notices = views.groupBy("user_name").transformWithStateInPandas(
        statefulProcessor=P.DelayedFollowup(delay_ms),
        outputStructType="kind string, user_name string, at_ms bigint, arrivals bigint",
        outputMode="Append",
        timeMode="ProcessingTime",
    )
    writer = notices.writeStream.format("parquet").option("path", f"{out}/table")
    return _run_processing_time(writer, out, trigger_s, linger_s=run_s)


def stream_delayed_followup(spark: SparkSession, folder: str) -> DataFrame:
    out = run_dir(spark, "stream_delayed_followup")
    run_delayed_followup(spark, folder, out, run_s=8)
    return spark.read.parquet(f"{out}/table").select("kind", "user_name", "at_ms", "arrivals")


def run_previous_event_ttl(spark, source, out, ttl_ms=3_600_000, max_files=None, trigger_s=None):
    """Previous-click lookup per user whose state expires after ``ttl_ms`` of
    processing time without access."""
    use_rocksdb_state(spark)
    ship_package(spark)
    views = _views(spark, source, max_files).select("seq", "user_name", "url", "ts_ms", "recv_ms")
    paired = views.groupBy("user_name").transformWithStateInPandas(
        statefulProcessor=P.PreviousEventTTL(ttl_ms),
        outputStructType="seq bigint, user_name string, prev_seq bigint, prev_url string, prev_ts_ms bigint",
        outputMode="Append",
        timeMode="ProcessingTime",
    )
    writer = paired.writeStream.format("parquet").option("path", f"{out}/table")
    return _run_processing_time(writer, out, trigger_s)


def stream_previous_event_ttl(spark: SparkSession, folder: str) -> DataFrame:
    out = run_dir(spark, "stream_previous_event_ttl")
    run_previous_event_ttl(spark, folder, out)
    return spark.read.parquet(f"{out}/table").select("seq", "user_name", "prev_seq", "prev_url", "prev_ts_ms")


def run_periodic_user_pv(spark, source, out, period_ms=10_000, delay="0 seconds", max_files=None, trigger_s=None):
    """Per-user cumulative page views on event-time timers every ``period_ms``.

    Clicks behind the watermark are dropped by Spark before the processor
    sees them; ``delay`` sets how much disorder is tolerated. ``out/table``
    holds spans of ticks with one count, which :func:`periodic_ticks` lists.
    """
    use_rocksdb_state(spark)
    ship_package(spark)
    views = (
        _views(spark, source, max_files)
        .select("seq", "user_name", "ts_ms", "recv_ms", event_ts("ts_ms").alias("event_ts"))
        .withWatermark("event_ts", delay)
    )
    ticks = views.groupBy("user_name").transformWithStateInPandas(
        statefulProcessor=P.PeriodicPageViews(period_ms),
        outputStructType="user_name string, first_ms bigint, last_ms bigint, pv bigint",
        outputMode="Append",
        timeMode="EventTime",
    )
    writer = ticks.writeStream.format("parquet").option("path", f"{out}/table")
    return _finish(writer, out, trigger_s)


def periodic_ticks(spark: SparkSession, out: str, period_ms: int = 10_000) -> DataFrame:
    """One row per tick that :func:`run_periodic_user_pv` has reported under ``out``."""
    write_differences(spark)
    spans = spark.read.schema("user_name string, first_ms bigint, last_ms bigint, pv bigint").parquet(f"{out}/table")
    return spans.select("user_name", F.explode(F.sequence("first_ms", "last_ms", F.lit(period_ms))).alias("tick_ms"), "pv")


def stream_periodic_user_pv(spark: SparkSession, folder: str) -> DataFrame:
    out = run_dir(spark, "stream_periodic_user_pv")
    run_periodic_user_pv(spark, folder, out)
    return periodic_ticks(spark, out)


# --------------------------------------------------------------------------- combined watermark


def run_union_watermark(spark, source, out, max_files=None, trigger_s=None):
    """Per click of two merged feeds, the combined zero-disorder watermark.

    Both feeds are read as separate streams and merged. Each micro-batch is
    scanned in arrival order with the skew-safe prefix scan, seeded with the
    largest event time each feed had before the batch; the new per-feed
    maxima are stored per batch id, so a replayed batch recomputes the same
    rows.
    """
    from clickflow.operators import prefix
    from clickflow.operators.running import global_

    views = _views(spark, source, max_files).select("seq", "stream", "ts_ms", "recv_ms")
    edge_a = views.where(F.col("stream") == "edge-a")
    edge_b = views.where(F.col("stream") == "edge-b")
    merged = edge_a.unionByName(edge_b)
    seen_table = f"{out}/seen"
    lowest = -(2**63)

    def report(merged_batch: DataFrame, batch_id: int) -> None:
        seen = read_latest_batch(spark, seen_table, before=batch_id)
        with kept(merged_batch) as batch:
            first = batch.agg(F.min("recv_ms")).first()[0]
            seeds = []
            if seen is not None and first is not None:
                row = seen.first()
                for i, (name, value) in enumerate((("edge-a", row.a), ("edge-b", row.b))):
                    if value is not None:
                        seeds.append((lowest + i, name, int(value), first, True))
            seed_df = spark.createDataFrame(
                seeds, "seq bigint, stream string, ts_ms bigint, recv_ms bigint, _seed boolean"
            )
            rows = batch.withColumn("_seed", F.lit(False)).unionByName(seed_df)
            scanned = global_(
                rows,
                [
                    prefix.running_max("_a", F.when(F.col("stream") == "edge-a", F.col("ts_ms")), inclusive=False),
                    prefix.running_max("_b", F.when(F.col("stream") == "edge-b", F.col("ts_ms")), inclusive=False),
                ],
            )
            both = F.col("_a").isNotNull() & F.col("_b").isNotNull()
            out_rows = scanned.where(~F.col("_seed")).select(
                "seq", "stream", "ts_ms", F.when(both, F.least("_a", "_b") - F.lit(1)).alias("union_wm_ms")
            )
            write_batch(out_rows, f"{out}/table", batch_id)
            # A batch without rows of a feed keeps what the feed had reached.
            known = seen.first().asDict() if seen is not None else {}
            totals = [
                F.greatest(F.max(F.when(F.col("stream") == name, F.col("ts_ms"))), F.lit(known.get(c)).cast("long")).alias(c)
                for name, c in (("edge-a", "a"), ("edge-b", "b"))
            ]
            write_batch(rows.agg(*totals), seen_table, batch_id)

    writer = merged.writeStream.foreachBatch(report)
    return _finish(writer, out, trigger_s)


def stream_union_watermark(spark: SparkSession, folder: str) -> DataFrame:
    out = run_dir(spark, "stream_union_watermark")
    run_union_watermark(spark, folder, out)
    return read_batches(spark, f"{out}/table", "seq bigint, stream string, ts_ms bigint, union_wm_ms bigint")


# --------------------------------------------------------------------------- lateness of streamed click lines


def run_socket_late_flags(spark, source, out, delay_ms=2000, max_files=None, trigger_s=None):
    """Parse streamed click lines, quarantine unparsable ones, and flag clicks
    behind a watermark tolerating ``delay_ms`` of disorder.

    Lines arrive in (ingest_ts, line_id) order across micro-batches. Each
    batch is scanned in that order with the skew-safe prefix scan, seeded
    with the largest event time seen before the batch, which is stored per
    batch id so a replayed batch recomputes the same rows.
    """
    from clickflow.plans.lateness import with_watermark_ms

    lines = stream_table(spark, source, "click_lines", max_files).select("line_id", "ingest_ts", "value")
    seen_table = f"{out}/seen"
    lowest = -(2**63)

    def flag(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_clicks(batch).persist()
        try:
            write_batch(rejected_lines(parsed), f"{out}/quarantine", batch_id)
            clicks = valid_clicks(parsed).select(
                "line_id", "user_name", "url", "ts_ms", F.unix_micros("ingest_ts").alias("_arrival")
            ).withColumn("_seed", F.lit(False))
            seen = read_latest_batch(spark, seen_table, before=batch_id)
            first = clicks.agg(F.min("_arrival")).first()[0]
            known = seen.first().hi if seen is not None else None
            seeds = [(lowest, "", "", known, first, True)] if known is not None and first is not None else []
            seed_df = spark.createDataFrame(
                seeds,
                "line_id bigint, user_name string, url string, ts_ms bigint, _arrival bigint, _seed boolean",
            )
            rows = clicks.unionByName(seed_df)
            flagged = with_watermark_ms(rows, delay_ms, order=("_arrival", "line_id"))
            write_batch(
                flagged.where(~F.col("_seed")).select("line_id", "user_name", "url", "ts_ms", "wm_ms", "is_late"),
                f"{out}/table",
                batch_id,
            )
            # A batch without valid lines keeps the largest time before it.
            reached = F.greatest(F.max("ts_ms"), F.lit(known).cast("long"))
            write_batch(rows.agg(reached.alias("hi")), seen_table, batch_id)
        finally:
            parsed.unpersist()

    writer = lines.writeStream.foreachBatch(flag)
    return _finish(writer, out, trigger_s)


def stream_socket_late_flags(spark: SparkSession, folder: str) -> DataFrame:
    out = run_dir(spark, "stream_socket_late_flags")
    run_socket_late_flags(spark, folder, out)
    return read_batches(
        spark,
        f"{out}/table",
        "line_id bigint, user_name string, url string, ts_ms bigint, wm_ms bigint, is_late boolean",
    )


# --------------------------------------------------------------------------- the per-user state job

TRACE_COLUMNS = ["seq", "user_name", "history_size", "map_count", "first_url", "last_ts_ms", "label", "global_count"]


def run_keyed_state_trace(spark, source, out, max_files=None, trigger_s=None):
    """The per-user state job as a stream: list, map, value and aggregating
    state per user (transformWithState), then a global click number carried
    across micro-batches.

    Event time is assigned with zero tolerated disorder, but no click is
    dropped: the state is kept in arrival order, not event time.
    """
    from clickflow.operators import prefix
    from clickflow.operators.running import global_

    use_rocksdb_state(spark)
    ship_package(spark)
    views = _views(spark, source, max_files).select("seq", "user_name", "url", "ts_ms", "recv_ms")
    traced = views.groupBy("user_name").transformWithStateInPandas(
        statefulProcessor=P.KeyedStateTrace(),
        outputStructType=(
            "seq bigint, user_name string, recv_ms bigint, url string, ts_ms bigint, "
            "counted bigint, mapped bigint, has_first boolean, first_url string"
        ),
        outputMode="Append",
        timeMode="None",
    )
    totals = f"{out}/totals"

    def number(traced_batch: DataFrame, batch_id: int) -> None:
        previous = read_latest_batch(spark, totals, before=batch_id)
        offset = previous.first().n if previous is not None else 0
        with kept(traced_batch) as batch:
            in_batch = [prefix.running_count("_n"), prefix.first_in_order("_first", ("_time", "seq"), F.col("url"))]
            size = F.col("counted") + F.col("_n")
            scanned = arrival_order(batch, in_batch).select(
                "seq",
                "user_name",
                "recv_ms",
                size.alias("history_size"),
                (F.col("mapped") + F.col("_n")).alias("map_count"),
                F.when(F.col("has_first"), F.col("first_url")).otherwise(F.col("_first")).alias("first_url"),
                F.col("ts_ms").alias("last_ts_ms"),
                F.concat(F.lit("count: "), size).alias("label"),
            )
            numbered = global_(scanned, [prefix.running_count("_i")]).withColumn(
                "global_count", F.col("_i") + F.lit(offset)
            )
            write_batch(numbered.select(*TRACE_COLUMNS), f"{out}/table", batch_id)
            write_batch(batch.agg((F.count(F.lit(1)) + F.lit(offset)).alias("n")), totals, batch_id)

    writer = traced.writeStream.foreachBatch(number)
    return _finish(writer, out, trigger_s)


def stream_keyed_state_trace(spark: SparkSession, folder: str) -> DataFrame:
    out = run_dir(spark, "stream_keyed_state_trace")
    run_keyed_state_trace(spark, folder, out)
    return read_batches(
        spark,
        f"{out}/table",
        "seq bigint, user_name string, history_size bigint, map_count bigint, first_url string, "
        "last_ts_ms bigint, label string, global_count bigint",
    ).select(*TRACE_COLUMNS)
