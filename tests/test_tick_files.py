"""Ticks are evenly spaced, so files that hold them stay small."""

from __future__ import annotations

import pytest
from clickflow.streaming.jobs import stream_periodic_user_pv


@pytest.fixture
def clicks(spark, tmp_path):
    """One user's first click and one ten million seconds later: a million ticks."""
    spark.conf.unset("parquet.writer.version")
    start, end = 10**12, 10**12 + 10**10
    rows = [(1, "a", "u", "/", start, start, "edge-a"), (2, "b", "u", "/", end, end, "edge-a")]
    columns = "seq bigint, event_uid string, user_name string, url string, ts_ms bigint, recv_ms bigint, stream string"
    spark.createDataFrame(rows, columns).write.parquet(f"{tmp_path}/page_views.parquet")
    yield str(tmp_path)
    spark.conf.unset("parquet.writer.version")


def written(ticks, folder) -> int:
    ticks.write.parquet(f"{folder}/ticks")
    assert ticks.sparkSession.read.parquet(f"{folder}/ticks").distinct().count() >= 10**6 - 1
    return sum(file.stat().st_size for file in (folder / "ticks").glob("*.parquet"))


def test_ticks_of_a_stream_take_little_room(spark, clicks, tmp_path):
    assert written(stream_periodic_user_pv(spark, clicks), tmp_path) < 200_000
