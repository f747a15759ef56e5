"""Running aggregates equal their plain-window SQL, however the scan is bucketed."""

from __future__ import annotations

import pytest

from clickflow.plans import running as R
from tests.compare import assert_same, duck, duck_rows, spark_rows

CASES = [
    (R.running_user_count, R.RUNNING_USER_COUNT_SQL),
    (R.global_running_count, R.GLOBAL_RUNNING_COUNT_SQL),
    (R.most_active_user, R.MOST_ACTIVE_USER_SQL),
    (R.running_count_label, R.RUNNING_COUNT_LABEL_SQL),
    (R.keyed_counter_map, R.KEYED_COUNTER_MAP_SQL),
    (R.running_max_timestamp, R.RUNNING_MAX_TIMESTAMP_SQL),
    (R.running_max_by_timestamp, R.RUNNING_MAX_BY_TIMESTAMP_SQL),
    (R.first_url_last_ts, R.FIRST_URL_LAST_TS_SQL),
    (R.keyed_state_trace, R.KEYED_STATE_TRACE_SQL),
    (R.previous_event, R.PREVIOUS_EVENT_SQL),
    (R.previous_event_ttl, R.PREVIOUS_EVENT_TTL_SQL),
    (R.recent_event_history, R.RECENT_EVENT_HISTORY_SQL),
    (R.every_nth_average_timestamp, R.EVERY_NTH_AVERAGE_TIMESTAMP_SQL),
    (R.user_final_stats, R.USER_FINAL_STATS_SQL),
    (R.user_click_history, R.USER_CLICK_HISTORY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, odd_dir, job, sql):
    assert_same(spark_rows(job(spark, odd_dir)), duck_rows(duck(odd_dir), sql))


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_across_many_buckets(spark, small_dir, many_buckets, job, sql):
    assert_same(spark_rows(job(spark, small_dir)), duck_rows(duck(small_dir), sql))
