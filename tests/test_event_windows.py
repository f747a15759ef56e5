"""Corrected and complete windows, and the saved state of a stream, with restarts between the micro-batches."""

from __future__ import annotations

import os

import pyarrow.parquet as pq

from clickflow.plans import running as R
from clickflow.sources.tables import PAGE_VIEWS
from clickflow.streaming import event_windows as E
from clickflow.streaming import jobs as J
from clickflow.streaming.saved_state import saved_click_history, saved_clicks
from tests.compare import assert_same, duck, duck_rows, spark_rows
from tests.test_streaming import ARRIVAL, PARTS, run_in_parts, stage

HOUR = 3_600_000


def hour_bounds(folder):
    """For each hour the rows that arrive before both feeds have passed it, and all rows."""
    views = sorted(pq.read_table(os.path.join(folder, "page_views.parquet")).to_pylist(), key=lambda v: (v["recv_ms"], v["seq"]))
    latest, early, every = dict.fromkeys(E.FEEDS, -(2**63)), {}, {}
    for view in views:
        hour = view["ts_ms"] // HOUR * HOUR
        every[hour] = every.get(hour, 0) + 1
        if min(latest.values()) < hour + HOUR:
            early[hour] = early.get(hour, 0) + 1
        latest[view["stream"]] = max(latest[view["stream"]], view["ts_ms"])
    return early, every


def check_hours(found, folder):
    early, every = hour_bounds(folder)
    assert len({hour for hour, _ in found}) == len(found)
    assert set(early) <= {hour for hour, _ in found} <= set(every)
    assert all(max(1, early.get(hour, 0)) <= views <= every[hour] for hour, views in found)


def test_complete_hours(spark, table_dir):
    check_hours([tuple(row) for row in E.complete_hour_views(spark, table_dir).collect()], table_dir)


def test_hours_are_published_as_both_feeds_pass_them(spark, small_dir, tmp_path):
    source, out = str(tmp_path / "source"), f"{spark.conf.get('spark.checkpoint.dir')}/hours-{tmp_path.name}"
    spark.createDataFrame([], PAGE_VIEWS).write.parquet(f"{out}/control/start")
    published = []
    for part in range(PARTS):
        stage(small_dir, "page_views", ARRIVAL, source, part)
        E.run_complete_hours(spark, source, f"{out}/control", out)
        published.append(spark.read.schema("hour_start_ms bigint, views bigint").parquet(f"{out}/table").count())
    J.end_of_input(spark, f"{out}/control", "end")
    E.run_complete_hours(spark, source, f"{out}/control", out)
    assert 0 < published[0] < published[1] < published[2]
    reached = [row.watermark_ms for row in spark.read.parquet(f"{out}/progress").orderBy("batch", "watermark_ms").collect()]
    assert reached == sorted(reached) and len(set(reached)) > PARTS
    check_hours([tuple(row) for row in spark.read.parquet(f"{out}/table").collect()], small_dir)


def test_saved_click_history(spark, table_dir):
    assert_same(spark_rows(saved_click_history(spark, table_dir)), duck_rows(duck(table_dir), R.SAVED_CLICKS_SQL))


def test_a_job_goes_on_after_its_state_was_read(spark, small_dir, tmp_path):
    def run(spark, source, out, max_files):
        J.run_keyed_state_trace(spark, source, out, max_files)
        counts.append(saved_clicks(spark, f"{out}/checkpoint").count())

    counts = []
    _, out = run_in_parts(spark, small_dir, "page_views", ARRIVAL, run, tmp_path)
    assert counts == sorted(set(counts))
    assert_same(spark_rows(saved_clicks(spark, f"{out}/checkpoint")), duck_rows(duck(small_dir), R.SAVED_CLICKS_SQL))
