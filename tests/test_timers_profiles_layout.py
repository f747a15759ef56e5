"""Timer reports, profile upserts and partition layouts."""

from __future__ import annotations

import uuid
from collections import Counter

import pytest

from clickflow.operators.profile import ProfileTable, batch_profile
from clickflow.plans import layout as LY
from clickflow.plans import profiles as PR
from tests.compare import assert_same, duck, duck_rows, spark_rows


def test_profile_merge_is_idempotent(spark, small_dir):
    views = PR.page_views(spark, small_dir)
    table = ProfileTable(spark, f"{spark.conf.get('spark.checkpoint.dir')}/profile-{uuid.uuid4().hex}")
    assert PR.merge_daily(spark, views, table) > 0
    before = spark_rows(table.current())
    assert PR.merge_daily(spark, views, table) == 0
    assert table.merge("again", views.limit(0)) is True
    # A merge that stopped halfway leaves files but no record.
    batch_profile(views).write.parquet(f"{table.profiles}/batch=stopped/attempt=a0")
    assert_same(spark_rows(table.current()), before)
    assert table.merge("stopped", views.limit(0)) is True


LAYOUTS = [LY.repartition_by_key, LY.repartition_random, LY.repartition_round_robin]


@pytest.mark.parametrize("job", LAYOUTS, ids=[j.__name__ for j in LAYOUTS])
def test_layout_keeps_rows_and_partition_count(spark, odd_dir, job):
    out = job(spark, odd_dir, n=5)
    assert out.rdd.getNumPartitions() == 5
    assert_same(spark_rows(out), duck_rows(duck(odd_dir), LY.SAME_ROWS_SQL))


def test_by_key_never_splits_a_user(spark, odd_dir):
    out = LY.repartition_by_key(spark, odd_dir, n=5)
    parts = out.rdd.mapPartitionsWithIndex(lambda i, rows: ((r.user_name, i) for r in rows)).distinct().collect()
    users = Counter(u for u, _ in parts)
    assert max(users.values()) == 1


def test_round_robin_sizes_differ_by_at_most_one(spark, odd_dir):
    out = LY.repartition_round_robin(spark, odd_dir, n=7)
    sizes = out.rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)]).collect()
    assert len(sizes) == 7 and max(sizes) - min(sizes) <= 1


def test_random_placement_is_repeatable(spark, odd_dir):
    def placement():
        out = LY.repartition_random(spark, odd_dir, n=6)
        return sorted(out.rdd.mapPartitionsWithIndex(lambda i, rows: ((r.seq, i) for r in rows)).collect())

    assert placement() == placement()


@pytest.mark.parametrize("source,target", [(2, 4), (4, 2), (3, 3), (1, 5)])
def test_rescale(spark, small_dir, source, target):
    out = LY.rescale_partitions(spark, small_dir, source, target)
    assert out.rdd.getNumPartitions() == target
    assert_same(spark_rows(out), duck_rows(duck(small_dir), LY.SAME_ROWS_SQL))


def test_rescale_merges_many_pieces_without_a_shuffle(spark):
    rows = spark.range(0, 1000, 1, 20)
    out = LY.layout.rescale(rows, 2, 4)
    sizes = out.rdd.glom().map(len).collect()
    assert sizes == [250] * 4 and sorted(r.id for r in out.collect()) == list(range(1000))
    assert "Exchange" not in out._jdf.queryExecution().executedPlan().toString()
