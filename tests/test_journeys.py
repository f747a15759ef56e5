"""Visits, funnel, credited pages and retention against SQL, with busy users cut into many ranges."""

from __future__ import annotations

import pytest

from clickflow.plans import journeys as J
from tests.compare import assert_same, duck, duck_rows, spark_rows

JOBS = [
    (J.click_sessions, J.CLICK_SESSIONS_SQL),
    (J.purchase_funnel, J.PURCHASE_FUNNEL_SQL),
    (J.purchase_last_page, J.PURCHASE_LAST_PAGE_SQL),
    (J.user_retention, J.USER_RETENTION_SQL),
    (J.action_path_flow, J.ACTION_PATH_FLOW_SQL),
    (J.purchase_steps, J.PURCHASE_STEPS_SQL),
]


@pytest.mark.parametrize("job, sql", JOBS, ids=[job.__name__ for job, _ in JOBS])
def test_equals_sql(spark, table_dir, many_buckets, job, sql):
    assert_same(spark_rows(job(spark, table_dir)), duck_rows(duck(table_dir), sql))


def test_funnel_steps_count_only_in_order(spark):
    # Made up: one user pays before buying, another goes all the way.
    paths = {"ana": ["signin", "browse", "payment", "basket"], "bo": list(J.FUNNEL), "cy": ["browse", None]}
    rows = [(i, user, action, i) for user, path in paths.items() for i, action in enumerate(path)]
    got = J.funnel(spark.createDataFrame(rows, "action_seq long, user_id string, action string, ts_ms long"))
    assert [r.users for r in got.orderBy("step").collect()] == [2, 2, 2, 1, 1]


def test_dwell_quantiles_are_within_their_bounds(spark, table_dir, many_buckets):
    bounds = {url: rest for url, *rest in duck_rows(duck(table_dir), J.PAGE_DWELL_BOUNDS_SQL)}
    found = J.page_dwell_quantiles(spark, table_dir).collect()
    assert sorted((r.url, r.timed_views) for r in found) == sorted((url, n) for url, (n, *_) in bounds.items())
    for row in found:
        _, median_low, median_high, p90_low, p90_high = bounds[row.url]
        assert median_low <= row.median_ms <= median_high and p90_low <= row.p90_ms <= p90_high
        assert row.median_ms <= row.p90_ms
