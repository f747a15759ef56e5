"""Tables as folders of part files, empty branches, extreme values and uneven arrival times."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from clickflow.functions.text import trim_control
from clickflow.operators.prefix import BUCKET, with_arrival_bucket
from clickflow.plans import ingest, lateness, running, shaping, words
from clickflow.streaming import jobs


def split_copy(spark, source: str, target: str, *names: str) -> str:
    """Copy tables so that each is a folder of several part files."""
    for name in names:
        table = spark.read.parquet(os.path.join(source, f"{name}.parquet"))
        table.repartition(3).write.parquet(os.path.join(target, f"{name}.parquet"))
    return target


def test_streams_read_folders_of_part_files(spark, small_dir, tmp_path):
    folder = split_copy(spark, small_dir, str(tmp_path), "page_views", "word_lines")
    got = jobs.stream_running_user_count(spark, folder)
    want = running.running_user_count(spark, small_dir)
    assert got.select("seq").exceptAll(want.select("seq")).count() == 0
    assert got.count() == want.count() > 0
    assert jobs.stream_word_count(spark, folder).count() == words.bounded_stream_word_count(spark, small_dir).count()


def test_one_late_instant_does_not_fill_a_bucket(spark):
    rows = spark.range(10_000).select(F.when(F.col("id") == 0, 2**52).otherwise(F.col("id")).alias("at"))
    sizes = [r["count"] for r in with_arrival_bucket(rows, "at", target_rows=1000, fewest=2).groupBy(BUCKET).count().collect()]
    assert len(sizes) == 10 and max(sizes) < 1300


def test_trim_keeps_a_space_before_an_inner_line_separator(spark):
    texts = spark.createDataFrame([(" a \u0085",), ("\tb   \r",)], "s string")
    assert [r[0] for r in texts.select(trim_control("s")).collect()] == ["a \u0085", "b  "]


def test_branches_without_rows_are_empty(spark, small_dir, tmp_path):
    spark.read.parquet(f"{small_dir}/page_views.parquet").filter("false").write.parquet(f"{tmp_path}/page_views.parquet")
    assert shaping.split_by_filter(spark, str(tmp_path)).count() == 0
    assert shaping.route_side_outputs(spark, str(tmp_path)).count() == 0


def test_extreme_event_times_and_no_valid_line(spark, small_dir, tmp_path):
    lines = spark.read.parquet(f"{small_dir}/click_lines.parquet").limit(2)
    for name, value in (("high", 2**63 - 1), ("low", -(2**63)), ("none", "x")):
        folder = f"{tmp_path}/{name}"
        lines.withColumn("value", F.lit(f"ana, /x, {value}")).write.parquet(f"{folder}/click_lines.parquet")
        clean = ingest.clean_click_ingest(spark, folder).collect()
        assert [r.ts_ms for r in clean] == ([] if name == "none" else [value])
        flags = ingest.socket_late_flags(spark, folder).collect()
        assert len(flags) == (0 if name == "none" else 2)
