"""Streaming jobs resume from their checkpoints and end with the batch results.

Each source table is cut into three files in arrival order. A job runs after
each file arrives, so it is stopped and restarted from its checkpoint
between micro-batches; its final output must equal the batch job's result.
"""

from __future__ import annotations

import os
import uuid

import pyarrow.parquet as pq

from clickflow.plans import ingest as I
from clickflow.plans import patterns as PT
from clickflow.plans import profiles as PR
from clickflow.plans import running as R
from clickflow.plans import shaping as S
from clickflow.plans import words as WD
from clickflow.operators.profile import ProfileTable
from clickflow.streaming import jobs as J
from clickflow.streaming.runner import read_batches, read_latest_batch, write_batch
from tests.compare import assert_same, duck, duck_rows, spark_rows

PARTS = 3


def stage(src_dir: str, table: str, order: list[str], dest: str, part: int) -> None:
    """Copy the ``part``-th of ``PARTS`` slices of ``table`` (in ``order``) into ``dest``."""
    t = pq.read_table(os.path.join(src_dir, f"{table}.parquet"))
    t = t.sort_by([(c, "ascending") for c in order])
    n = t.num_rows
    lo, hi = n * part // PARTS, n * (part + 1) // PARTS
    os.makedirs(dest, exist_ok=True)
    pq.write_table(t.slice(lo, hi - lo), os.path.join(dest, f"{table}-{part:03d}.parquet"))


def run_in_parts(spark, src_dir, table, order, run, tmp_path, **kwargs):
    source = str(tmp_path / "source")
    out = f"{spark.conf.get('spark.checkpoint.dir')}/stream-{uuid.uuid4().hex}"
    for part in range(PARTS):
        stage(src_dir, table, order, source, part)
        run(spark, source, out, max_files=1, **kwargs)
    return source, out


ARRIVAL = ["recv_ms", "seq"]


def test_running_user_count(spark, small_dir, tmp_path):
    _, out = run_in_parts(spark, small_dir, "page_views", ARRIVAL, J.run_running_user_count, tmp_path)
    got = spark.read.parquet(f"{out}/table").select("seq", "user_name", "running_count")
    assert_same(spark_rows(got), duck_rows(duck(small_dir), R.RUNNING_USER_COUNT_SQL))


def test_every_nth_average(spark, small_dir, tmp_path):
    _, out = run_in_parts(spark, small_dir, "page_views", ARRIVAL, J.run_every_nth_average, tmp_path)
    got = spark.read.parquet(f"{out}/table").select("user_name", "n", "seq", "avg_ts_ms")
    assert_same(spark_rows(got), duck_rows(duck(small_dir), R.EVERY_NTH_AVERAGE_TIMESTAMP_SQL))


def test_dedupe_views(spark, odd_dir, tmp_path):
    _, out = run_in_parts(spark, odd_dir, "page_views", ARRIVAL, J.run_dedupe_views, tmp_path)
    got = spark.read.parquet(f"{out}/table").select(*J.VIEW_COLUMNS)
    assert_same(spark_rows(got), duck_rows(duck(odd_dir), PR.DEDUPE_REDELIVERED_VIEWS_SQL))


def test_most_active_user(spark, small_dir, tmp_path):
    _, out = run_in_parts(spark, small_dir, "page_views", ARRIVAL, J.run_most_active_user, tmp_path)
    got = read_latest_batch(spark, f"{out}/leader").select("leader_user", "leader_count").collect()
    last = duck(small_dir).sql(
        f"SELECT leader_user, leader_count FROM ({R.MOST_ACTIVE_USER_SQL}) m JOIN page_views USING (seq) "
        "ORDER BY recv_ms DESC, seq DESC LIMIT 1"
    ).fetchall()
    assert [tuple(r) for r in got] == last


def test_route_side_outputs(spark, small_dir, tmp_path):
    _, out = run_in_parts(spark, small_dir, "page_views", ARRIVAL, J.run_route_side_outputs, tmp_path)
    schema = "route string, seq bigint, user_name string, url string, ts_ms bigint"
    parts = [read_batches(spark, f"{out}/{r}", schema) for r in ("a", "b", "main")]
    for name, part in zip(("a", "b", "main"), parts):
        assert part.where(part.route != name).count() == 0
    got = parts[0].unionByName(parts[1]).unionByName(parts[2]).select("route", "seq", "user_name", "url", "ts_ms")
    assert_same(spark_rows(got), duck_rows(duck(small_dir), S.ROUTE_SIDE_OUTPUTS_SQL))


def test_user_profile_upsert(spark, odd_dir, tmp_path):
    _, out = run_in_parts(spark, odd_dir, "page_views", ARRIVAL, J.run_user_profile_upsert, tmp_path)
    got = ProfileTable(spark, f"{out}/profiles").current()
    assert_same(spark_rows(got), duck_rows(duck(odd_dir), PR.USER_PROFILE_UPSERT_SQL))


def test_url_window_count_bounds(spark, small_dir, tmp_path):
    source = str(tmp_path / "source")
    control = str(tmp_path / "control")
    out = f"{spark.conf.get('spark.checkpoint.dir')}/stream-{uuid.uuid4().hex}"
    empty = spark.read.parquet(os.path.join(small_dir, "page_views.parquet")).limit(0)
    empty.write.parquet(f"{control}/start")
    for part in range(PARTS):
        stage(small_dir, "page_views", ARRIVAL, source, part)
        J.run_url_window_count(spark, source, control, out, max_files=1)
    J.flush_url_windows(spark, source, control, out)
    got = {(r.window_start_ms, r.url): r.views for r in spark.read.parquet(f"{out}/table").collect()}
    con = duck(small_dir)
    rows = con.sql(
        "WITH w AS (SELECT url, ts_ms, max(ts_ms) OVER (ORDER BY recv_ms, seq ROWS BETWEEN UNBOUNDED PRECEDING "
        "AND 1 PRECEDING) - 2001 AS wm FROM page_views) "
        "SELECT ts_ms - ((ts_ms % 10000) + 10000) % 10000, url, count(*), "
        "count(*) FILTER (WHERE NOT coalesce(ts_ms <= wm, false)) FROM w GROUP BY 1, 2"
    ).fetchall()
    bounds = {(w, u): (on_time, total) for w, u, total, on_time in rows}
    for key, views in got.items():
        lo, hi = bounds[key]
        assert views >= 1 and lo <= views <= hi
    for key, (lo, _) in bounds.items():
        if lo > 0:
            assert key in got


def test_word_count(spark, small_dir, tmp_path):
    _, out = run_in_parts(spark, small_dir, "word_lines", ["line_id"], J.run_word_count, tmp_path)
    got = spark.read.parquet(f"{out}/table").select("line_id", "pos", "word", "running_count")
    assert_same(spark_rows(got), duck_rows(duck(small_dir), WD.BOUNDED_STREAM_WORD_COUNT_SQL))


def test_click_topic_landing(spark, odd_dir, tmp_path):
    _, out = run_in_parts(spark, odd_dir, "click_lines", ["line_id"], J.run_click_topic_landing, tmp_path)
    got = spark.read.parquet(f"{out}/table").select("kafka_partition", "kafka_offset", "ingest_ts", "value")
    assert_same(spark_rows(got), duck_rows(duck(odd_dir), I.CLICK_TOPIC_LANDING_SQL))


def test_click_topic_etl(spark, odd_dir, tmp_path):
    _, out = run_in_parts(spark, odd_dir, "click_lines", ["line_id"], J.run_click_topic_etl, tmp_path)
    got = read_batches(spark, f"{out}/output").select("line_id", "value")
    assert_same(spark_rows(got), duck_rows(duck(odd_dir), I.CLICK_TOPIC_ETL_SQL))
    quarantined = read_batches(spark, f"{out}/quarantine").count()
    topic_rows = duck(odd_dir).sql("SELECT count(*) FROM click_lines WHERE topic = 'clicks'").fetchall()[0][0]
    assert got.count() + quarantined == topic_rows


def test_resumable_pattern_match(spark, odd_dir, tmp_path):
    source = str(tmp_path / "source")
    out = f"{spark.conf.get('spark.checkpoint.dir')}/stream-{uuid.uuid4().hex}"
    for part in range(PARTS):
        stage(odd_dir, "user_actions", ["ts_ms", "action_seq"], source, part)
        J.run_pattern_match(spark, source, odd_dir, out, max_files=1, trigger_s=None)
    got = read_batches(spark, f"{out}/matches", J.MATCH_SCHEMA)
    assert_same(spark_rows(got), duck_rows(duck(odd_dir), PT.BROADCAST_PATTERN_MATCH_SQL))


def test_union_watermark(spark, small_dir, tmp_path):
    from clickflow.plans import lateness as L

    _, out = run_in_parts(spark, small_dir, "page_views", ARRIVAL, J.run_union_watermark, tmp_path)
    got = read_batches(spark, f"{out}/table").select("seq", "stream", "ts_ms", "union_wm_ms")
    assert_same(spark_rows(got), duck_rows(duck(small_dir), L.UNION_WATERMARK_SQL))


def test_previous_event_ttl_within_ttl_equals_previous_event(spark, small_dir, tmp_path):
    _, out = run_in_parts(spark, small_dir, "page_views", ARRIVAL, J.run_previous_event_ttl, tmp_path)
    got = spark.read.parquet(f"{out}/table").select("seq", "user_name", "prev_seq", "prev_url", "prev_ts_ms")
    assert_same(spark_rows(got), duck_rows(duck(small_dir), R.PREVIOUS_EVENT_SQL))


def test_delayed_followup_fires_once_per_user_and_instant(spark, small_dir):
    out = f"{spark.conf.get('spark.checkpoint.dir')}/stream-{uuid.uuid4().hex}"
    J.run_delayed_followup(spark, small_dir, out, delay_ms=2000, run_s=5)
    rows = spark.read.parquet(f"{out}/table").collect()
    arrived = {(r.user_name, r.at_ms): r.arrivals for r in rows if r.kind == "arrived"}
    fired = {(r.user_name, r.at_ms): r.arrivals for r in rows if r.kind == "fired"}
    total = spark.read.parquet(os.path.join(small_dir, "page_views.parquet")).count()
    assert sum(arrived.values()) == total
    assert fired == {(u, at + 2000): n for (u, at), n in arrived.items()}


def test_socket_late_flags_stream(spark, odd_dir, tmp_path):
    source, out = run_in_parts(
        spark, odd_dir, "click_lines", ["ingest_ts", "line_id"], J.run_socket_late_flags, tmp_path
    )
    got = read_batches(spark, f"{out}/table").select("line_id", "user_name", "url", "ts_ms", "wm_ms", "is_late")
    assert_same(spark_rows(got), duck_rows(duck(odd_dir), I.SOCKET_LATE_FLAGS_SQL))
    quarantined = read_batches(spark, f"{out}/quarantine").count()
    total = duck(odd_dir).sql("SELECT count(*) FROM click_lines").fetchall()[0][0]
    assert got.count() + quarantined == total


def test_keyed_state_trace_stream(spark, small_dir, tmp_path):
    _, out = run_in_parts(spark, small_dir, "page_views", ARRIVAL, J.run_keyed_state_trace, tmp_path)
    got = read_batches(spark, f"{out}/table").select(*J.TRACE_COLUMNS)
    assert_same(spark_rows(got), duck_rows(duck(small_dir), R.KEYED_STATE_TRACE_SQL))


def test_keyed_state_shares_few_buckets(spark, odd_dir, tmp_path):
    """With two key buckets, many users, words and event ids share one group;
    counts and seen ids are still kept per key across restarts."""
    _, out = run_in_parts(
        spark, odd_dir, "page_views", ARRIVAL, J.run_dedupe_views, tmp_path / "dedupe", key_buckets=2
    )
    got = spark.read.parquet(f"{out}/table").select(*J.VIEW_COLUMNS)
    assert_same(spark_rows(got), duck_rows(duck(odd_dir), PR.DEDUPE_REDELIVERED_VIEWS_SQL))
    _, out = run_in_parts(
        spark, odd_dir, "page_views", ARRIVAL, J.run_running_user_count, tmp_path / "users", key_buckets=2
    )
    got = spark.read.parquet(f"{out}/table").select("seq", "user_name", "running_count")
    assert_same(spark_rows(got), duck_rows(duck(odd_dir), R.RUNNING_USER_COUNT_SQL))
    _, out = run_in_parts(spark, odd_dir, "word_lines", ["line_id"], J.run_word_count, tmp_path / "words", key_buckets=2)
    got = spark.read.parquet(f"{out}/table").select("line_id", "pos", "word", "running_count")
    assert_same(spark_rows(got), duck_rows(duck(odd_dir), WD.BOUNDED_STREAM_WORD_COUNT_SQL))


def test_running_maxima(spark, odd_dir, tmp_path):
    _, out = run_in_parts(spark, odd_dir, "page_views", ARRIVAL, J.run_running_maxima, tmp_path)
    got = read_batches(spark, f"{out}/table")
    assert_same(spark_rows(got), duck_rows(duck(odd_dir), R.RUNNING_MAXIMA_SQL))
    labels = read_batches(spark, f"{out}/labelled").groupBy("label").count().collect()
    assert {r["label"]: r["count"] for r in labels} == dict.fromkeys(("max:", "maxBy:"), got.count())


def test_topic_url_counts(spark, odd_dir, tmp_path):
    _, out = run_in_parts(spark, odd_dir, "click_lines", ["line_id"], J.run_topic_url_counts, tmp_path)
    got = read_batches(spark, f"{out}/output").groupBy("url").agg({"views": "max"})
    assert_same(spark_rows(got), duck_rows(duck(odd_dir), I.TOPIC_URL_COUNTS_SQL))
    lines = spark.read.parquet(f"{odd_dir}/click_lines.parquet").count()
    valid = I.parse_click_lines(spark, odd_dir).count()
    assert spark.read.parquet(f"{out}/quarantine").count() == lines - valid


def test_text_files_as_a_bounded_stream(spark, tmp_path):
    # Made up: lines with characters that end a line in some readers.
    rows = [(1, "a b\ra"), (2, ""), (3, "  a "), (4, "b\u2028 a\n a"), (5, "   ")]
    lines = spark.createDataFrame(rows, "line_id long, line string")
    lines.selectExpr("to_json(struct(line_id, line))").write.text(f"{tmp_path}/lines")
    out = f"{spark.conf.get('spark.checkpoint.dir')}/stream-{uuid.uuid4().hex}"
    got = J.bounded_text_word_count(spark, f"{tmp_path}/lines", out)
    assert_same(spark_rows(got), spark_rows(WD.running_word_count(WD.token_occurrences(lines))))


def test_unfinished_and_repeated_writes_are_not_read(spark, tmp_path):
    table = f"{tmp_path}/table"
    assert read_latest_batch(spark, table) is None
    for batch in (0, 1, 1):
        write_batch(spark.range(10), table, batch)
    spark.range(3).write.parquet(f"{table}/batch=1/attempt=a0")
    spark.range(3).write.parquet(f"{table}/batch=2/attempt=a0")
    assert read_batches(spark, table).count() == 20
    assert read_latest_batch(spark, table).count() == 10
    assert read_latest_batch(spark, table, before=2).count() == 10
    assert read_latest_batch(spark, table, before=0) is None


def test_the_watermark_outlasts_a_batch_without_valid_rows(spark, tmp_path):
    # Made up: a valid line, a broken one and a late one, each in a micro-batch of its own.
    source = str(tmp_path / "source")
    out = f"{spark.conf.get('spark.checkpoint.dir')}/stream-{uuid.uuid4().hex}"
    os.makedirs(source)
    for i, value in enumerate(["ana, /a, 100000", "no click", "bo, /b, 90000"]):
        rows = [(i, "clicks", 0, i, f"2026-03-02 00:00:0{i}", value)]
        lines = spark.createDataFrame(rows, "line_id long, topic string, kafka_partition int, kafka_offset long, at string, value string")
        lines = lines.withColumn("ingest_ts", lines.at.cast("timestamp")).drop("at")
        pq.write_table(lines.toArrow(), f"{source}/click_lines-{i}.parquet")
        J.run_socket_late_flags(spark, source, out, max_files=1)
    found = read_batches(spark, f"{out}/table").orderBy("line_id").select("line_id", "wm_ms", "is_late")
    assert [tuple(row) for row in found.collect()] == [(0, None, False), (2, 97999, True)]


def test_a_silent_feed_keeps_its_watermark(spark, tmp_path):
    # Made up: after both feeds have delivered, one of them is silent for a micro-batch, then the other.
    source = str(tmp_path / "source")
    out = f"{spark.conf.get('spark.checkpoint.dir')}/stream-{uuid.uuid4().hex}"
    os.makedirs(source)
    batches = [[("edge-a", 500), ("edge-b", 300)], [("edge-a", 700)], [("edge-b", 900)], [("edge-a", 800)]]
    seq = 0
    for i, batch in enumerate(batches):
        rows = []
        for stream, ts in batch:
            seq += 1
            rows.append((seq, f"e{seq}", "ana", "/a", ts, 1000 + seq, stream))
        views = spark.createDataFrame(rows, "seq long, event_uid string, user_name string, url string, ts_ms long, recv_ms long, stream string")
        pq.write_table(views.toArrow(), f"{source}/page_views-{i}.parquet")
        J.run_union_watermark(spark, source, out, max_files=1)
    found = read_batches(spark, f"{out}/table").orderBy("seq").select("union_wm_ms")
    assert [row[0] for row in found.collect()] == [None, None, 299, 299, 699]


def test_seen_ids_are_kept_by_an_aggregation(spark, small_dir, tmp_path):
    """One pass of a built-in operator, instead of two calls from Python for each id."""
    _, out = run_in_parts(spark, small_dir, "page_views", ARRIVAL, J.run_dedupe_views, tmp_path)
    kept = spark.read.format("state-metadata").load(f"{out}/checkpoint").select("operatorName").distinct().collect()
    assert [row.operatorName for row in kept] == ["stateStoreSave"]


def test_pattern_match_keeps_the_last_action_of_each_user(spark, tmp_path):
    """The actions are made up: a copy of the last one and its successor come after a restart."""
    source, out = f"{tmp_path}/source", f"{spark.conf.get('spark.checkpoint.dir')}/stream-{uuid.uuid4().hex}"
    rules = [(1, 0, "basket", "purchase", "")]
    schema = "rule_id bigint, valid_from_ms bigint, action1 string, action2 string, note string"
    spark.createDataFrame(rules, schema).write.parquet(f"{tmp_path}/behavior_rules.parquet")
    basket = (2, "u", "basket", 20, None)
    for i, rows in enumerate([[(1, "u", "signin", 10, None), basket], [basket, (3, "u", "purchase", 30, None)]]):
        columns = "action_seq bigint, user_id string, action string, ts_ms bigint, device string"
        spark.createDataFrame(rows, columns).write.parquet(f"{source}/user_actions-{i}.parquet")
        J.run_pattern_match(spark, source, str(tmp_path), out, trigger_s=None)
    assert [tuple(r) for r in read_batches(spark, f"{out}/matches").collect()] == [("u", 3, 2, 1, "basket", "purchase")]
    assert [r.last.action for r in read_latest_batch(spark, f"{out}/checkpoint-users").collect()] == ["purchase"]
