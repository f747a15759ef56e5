"""Stateless shaping jobs equal their SQL on clean and odd tables."""

from __future__ import annotations

import pytest

from clickflow.plans import shaping as S
from tests.compare import assert_same, duck, duck_rows, spark_rows

CASES = [
    (S.project_user_names, S.PROJECT_USER_NAMES_SQL),
    (S.filter_user_clicks, S.FILTER_USER_CLICKS_SQL),
    (S.unpivot_click_fields, S.UNPIVOT_CLICK_FIELDS_SQL),
    (S.conditional_unpivot, S.CONDITIONAL_UNPIVOT_SQL),
    (S.conditional_emit, S.CONDITIONAL_EMIT_SQL),
    (S.render_clicks, S.RENDER_CLICKS_SQL),
    (S.labelled_output, S.LABELLED_OUTPUT_SQL),
    (S.time_floor_format, S.TIME_FLOOR_FORMAT_SQL),
    (S.event_time_assign, S.EVENT_TIME_ASSIGN_SQL),
    (S.tumbling_window_assign, S.TUMBLING_WINDOW_ASSIGN_SQL),
    (S.url_length_rich_map, S.URL_LENGTH_RICH_MAP_SQL),
    (S.split_by_filter, S.SPLIT_BY_FILTER_SQL),
    (S.route_side_outputs, S.ROUTE_SIDE_OUTPUTS_SQL),
    (S.union_all_streams, S.UNION_ALL_STREAMS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, table_dir, job, sql):
    assert_same(spark_rows(job(spark, table_dir)), duck_rows(duck(table_dir), sql))


def test_url_length_counts_utf16_units(spark):
    rows = [(1, "/help"), (2, "/help/"), (3, "/café"), (4, "/\U0001f600x"), (5, None)]
    df = spark.createDataFrame(rows, "seq long, url string")
    got = dict(S.shape.url_length_rich_map(df).collect())
    want = {s: (None if u is None else len(u.encode("utf-16-le")) // 2) for s, u in rows}
    assert got == want


def test_time_floor_text_handles_negative_and_edges(spark):
    from clickflow.functions.time import floor_text

    df = spark.createDataFrame([(1772409659934,), (-1,), (0,), (4,)], "ts long")
    got = [r[0] for r in df.select(floor_text("ts", 5)).collect()]
    assert got == [
        "2026-03-02 00:00:59.930",
        "1969-12-31 23:59:59.995",
        "1970-01-01 00:00:00.000",
        "1970-01-01 00:00:00.000",
    ]


def test_tokenize_follows_single_space_split(spark):
    from clickflow.functions.text import tokenize

    lines = ["a  b  ", " a", "", "   ", "x\ty　z", "end."]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = [list(r[0]) for r in df.select(tokenize("line")).collect()]
    assert got == [["a", "", "b"], ["", "a"], [""], [], ["x\ty　z"], ["end."]]
