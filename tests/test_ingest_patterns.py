"""Click-line parsing, ingest and behaviour-rule jobs against SQL."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from clickflow.plans import ingest as I
from clickflow.plans import patterns as P
from tests.compare import assert_same, duck, duck_rows, spark_rows

CASES = [
    (I.parse_click_lines, I.PARSE_CLICK_LINES_SQL),
    (I.clean_click_ingest, I.CLEAN_CLICK_INGEST_SQL),
    (I.socket_late_flags, I.SOCKET_LATE_FLAGS_SQL),
    (P.rule_in_force, P.RULE_IN_FORCE_SQL),
    (P.broadcast_pattern_match, P.BROADCAST_PATTERN_MATCH_SQL),
    (P.rule_match_counts, P.RULE_MATCH_COUNTS_SQL),
    (P.tumbling_window_join, P.TUMBLING_WINDOW_JOIN_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, table_dir, job, sql):
    assert_same(spark_rows(job(spark, table_dir)), duck_rows(duck(table_dir), sql))


@pytest.mark.parametrize("job,sql", CASES[2:6], ids=[c[0].__name__ for c in CASES[2:6]])
def test_matches_sql_across_many_buckets(spark, small_dir, many_buckets, job, sql):
    assert_same(spark_rows(job(spark, small_dir)), duck_rows(duck(small_dir), sql))


def test_timeline_plan_equals_broadcast_plan(spark, odd_dir):
    from clickflow.operators.asof import rule_in_force

    actions = P.distinct_actions(P.user_actions(spark, odd_dir).select("action_seq", "user_id", "action", "ts_ms"))
    rules = P.behavior_rules(spark, odd_dir).select("rule_id", "valid_from_ms", "action1", "action2")
    small = rule_in_force(actions, rules, "ts_ms", ["action1", "action2"], row_id="action_seq")
    large = rule_in_force(actions, rules, "ts_ms", ["action1", "action2"], row_id="action_seq", broadcast_limit=0)
    cols = ["action_seq", "user_id", "action", "ts_ms", "rule_id", "action1", "action2"]
    assert_same(spark_rows(large.select(*cols)), spark_rows(small.select(*cols)))


def test_parse_edge_cases(spark):
    from clickflow.operators.ingest import parse_clicks

    # Made-up click lines covering each parse rule.
    lines = [
        (1, "ana,\t/basket , +5,extra"),
        (2, ",,7"),
        (3, "Bob,./cart"),
        (4, "Bob,./cart,"),
        (5, "Bob,./cart,1.5"),
        (6, ""),
        (7, None),
        (8, "Bob,./cart,1e3"),
        (9, "Bob,./cart,ten"),
        (10, "Bob,./cart,99999999999999999999"),
        (11, "  Bob\u00a0 , /x ,\t-42\r"),
    ]
    df = spark.createDataFrame(lines, "line_id long, value string")
    got = {r.line_id: (r.user_name, r.url, r.ts_ms, r._valid) for r in parse_clicks(df).collect()}
    assert got[1] == ("ana", "/basket", 5, True)
    assert got[2] == ("", "", 7, True)
    for bad in (3, 4, 5, 6, 7, 8, 9, 10):
        assert got[bad][3] is False
    assert got[11] == ("Bob\u00a0", "/x", -42, True)


def test_valid_and_rejected_lines_cover_the_input(spark, odd_dir):
    clicks, rejects = I.parse_click_lines_split(spark, odd_dir)
    ids = [r.line_id for r in clicks.select("line_id").collect()] + [r.line_id for r in rejects.select("line_id").collect()]
    total = I.click_lines(spark, odd_dir).count()
    assert len(ids) == total and len(set(ids)) == total


def test_clean_ingest_rerun_leaves_the_same_table(spark, odd_dir, tmp_path):
    lines = I.click_lines(spark, odd_dir)
    table, quarantine = str(tmp_path / "clicks"), str(tmp_path / "quarantine")
    I.write_clean_clicks(lines, table, quarantine)
    first = sorted(spark_rows(I.read_versioned(spark, table)))
    I.write_clean_clicks(lines, table, quarantine)
    again = I.read_versioned(spark, table)
    assert sorted(spark_rows(again)) == first
    assert again.select("user_name", "url", "ts_ms").distinct().count() == again.count()
    kept = again.count()
    parsed_valid = I.parse_click_lines(spark, odd_dir)
    assert kept <= parsed_valid.count()
    assert I.read_versioned(spark, quarantine).count() > 0
    # A later write that stopped halfway leaves files but no record.
    again.limit(1).write.parquet(f"{table}/version={'9' * 20}")
    assert sorted(spark_rows(I.read_versioned(spark, table))) == first


def _brute_in_force(rules, t):
    """The rule with the largest (start, id) among those starting at or before t."""
    if t is None:
        return None
    live = [r for r in rules if r[1] <= t]
    return max(live, key=lambda r: (r[1], r[0]))[0] if live else None


# Made-up rule starts and action times: ties, extremes of the long range and nulls.
EDGE = st.sampled_from([-(2**63), -1, 0, 1, 2**62, 2**63 - 1])
TIMES = st.one_of(st.none(), st.integers(min_value=-30, max_value=30), EDGE)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    starts=st.lists(st.one_of(st.integers(min_value=-20, max_value=20), EDGE), min_size=0, max_size=12),
    times=st.lists(TIMES, min_size=1, max_size=30),
)
def test_bucketed_rule_join_equals_brute_force(spark, starts, times):
    from clickflow.operators.asof import rule_in_force

    rules = [(i + 1, s, f"a{i}") for i, s in enumerate(starts)]
    rules_df = spark.createDataFrame(rules, "rule_id long, valid_from_ms long, action1 string")
    rows_df = spark.createDataFrame(list(enumerate(times)), "action_seq long, ts_ms long")
    expected = {i: _brute_in_force(rules, t) for i, t in enumerate(times)}
    for limit in (0, 1000):
        got = rule_in_force(
            rows_df, rules_df, "ts_ms", ["action1"], row_id="action_seq", broadcast_limit=limit
        ).collect()
        assert len(got) == len(times)
        assert {r.action_seq: r.rule_id for r in got} == expected
