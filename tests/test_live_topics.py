"""Streams that are stopped and restarted while rules change and messages are added."""

from __future__ import annotations

import os
import uuid

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from clickflow.plans import patterns as PT
from clickflow.streaming.live_rules import run_live_rules
from clickflow.streaming.rekey import rekey_click_topic, run_rekey_clicks
from clickflow.streaming.runner import read_batches
from tests.compare import assert_same, duck, duck_rows, spark_rows
from tests.test_streaming import PARTS, stage


def new_out(spark) -> str:
    return f"{spark.conf.get('spark.checkpoint.dir')}/stream-{uuid.uuid4().hex}"


def test_a_rule_applies_from_its_start_after_a_restart(spark, table_dir, tmp_path):
    source, out = str(tmp_path / "source"), new_out(spark)
    rules = pq.read_table(os.path.join(table_dir, "behavior_rules.parquet"))
    delivered = -(2**63)
    for part in range(PARTS):
        stage(table_dir, "user_actions", ["ts_ms", "action_seq"], source, part)
        latest = pc.max(pq.read_table(f"{source}/user_actions-{part:03d}.parquet").column("ts_ms")).as_py() or delivered
        # Each rule comes with the first actions that it may govern, and no earlier.
        start = rules.column("valid_from_ms")
        new = rules.filter(pc.and_(pc.greater(start, delivered), pc.less_equal(start, latest)))
        pq.write_table(new, f"{source}/behavior_rules-{part:03d}.parquet")
        delivered = latest
        run_live_rules(spark, source, source, out, key_buckets=5)
    assert_same(spark_rows(spark.read.parquet(f"{out}/table")), duck_rows(duck(table_dir), PT.BROADCAST_PATTERN_MATCH_SQL))


def expected_messages(spark, folder, batches):
    """Valid messages in the order of arrival, by the plain batch parser."""
    from clickflow.operators.ingest import parse_clicks, valid_clicks

    lines = spark.read.parquet(*batches).where("topic = 'clicks'")
    return valid_clicks(parse_clicks(lines)).orderBy("ingest_ts", "line_id").select("line_id", "user_name", "value").collect()


def check_topic(found, expected):
    assert sorted((m.line_id, m.key, m.value) for m in found) == sorted(map(tuple, expected))
    place = {row.line_id: i for i, row in enumerate(expected)}
    by_partition = {}
    for m in sorted(found, key=lambda m: m.out_offset):
        by_partition.setdefault(m.out_partition, []).append(m)
    for messages in by_partition.values():
        assert [m.out_offset for m in messages] == list(range(len(messages)))
        assert [place[m.line_id] for m in messages] == sorted(place[m.line_id] for m in messages)
    assert all(len({m.out_partition for m in found if m.key == key}) == 1 for key in {m.key for m in found})


def test_rekeyed_topic_holds_each_message_once(spark, table_dir, many_buckets):
    path = f"{table_dir}/click_lines.parquet"
    check_topic(rekey_click_topic(spark, table_dir).collect(), expected_messages(spark, table_dir, [path]))


@pytest.mark.parametrize("start", ["earliest", "latest"])
def test_a_restart_goes_on_at_the_next_offsets(spark, small_dir, tmp_path, start):
    source, out = str(tmp_path / "source"), new_out(spark)
    for part in range(PARTS):
        stage(small_dir, "click_lines", ["ingest_ts", "line_id"], source, part)
        run_rekey_clicks(spark, source, out, starting_offsets=start)
        # Nothing is new the second time.
        run_rekey_clicks(spark, source, out, starting_offsets=start)
    files = [f"{source}/click_lines-{part:03d}.parquet" for part in range(PARTS)]
    found = read_batches(spark, f"{out}/topic").collect()
    check_topic(found, expected_messages(spark, small_dir, files[1:] if start == "latest" else files))
