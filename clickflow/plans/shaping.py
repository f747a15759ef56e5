"""Per-click projections, filters, unpivots, rendering, routing and time fields.

These jobs are single narrow stages over ``page_views``: no shuffle, the
projection pruned to the columns used and filters pushed into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.functions.text import render_click
from clickflow.functions.time import event_ts, floor_text, window_start
from clickflow.operators import shape
from clickflow.session import run_dir
from clickflow.sources.tables import read_table

VIEW_COLUMNS = ("seq", "event_uid", "user_name", "url", "ts_ms", "recv_ms", "stream")

# The two users singled out by the routing and emission jobs.
FIRST_USER = "mirelo"
SECOND_USER = "Tavi"


def page_views(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "page_views")


PROJECT_USER_NAMES_SQL = "SELECT seq, user_name, CAST(1 AS BIGINT) AS one FROM page_views"


def project_user_names(spark: SparkSession, folder: str) -> DataFrame:
    """Each click to its user and a count of one."""
    return shape.project_user(page_views(spark, folder))


FILTER_USER_CLICKS_SQL = f"SELECT * FROM page_views WHERE user_name = '{FIRST_USER}'"


def filter_user_clicks(spark: SparkSession, folder: str, name: str = FIRST_USER) -> DataFrame:
    """Only the clicks of ``name``, matched exactly; all columns unchanged."""
    return shape.filter_user(page_views(spark, folder), name).select(*VIEW_COLUMNS)


UNPIVOT_CLICK_FIELDS_SQL = """
SELECT seq, 1 AS pos, user_name AS value FROM page_views
UNION ALL SELECT seq, 2, url FROM page_views
UNION ALL SELECT seq, 3, CAST(ts_ms AS VARCHAR) FROM page_views
"""


def unpivot_click_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Three strings per click: user, URL and timestamp."""
    return shape.unpivot_fields(page_views(spark, folder))


CONDITIONAL_UNPIVOT_SQL = f"""
SELECT seq, 'url' AS field, url AS value FROM page_views
UNION ALL SELECT seq, 'user', user_name FROM page_views WHERE user_name <> '{FIRST_USER}'
UNION ALL SELECT seq, 'ts', CAST(ts_ms AS VARCHAR) FROM page_views WHERE user_name <> '{FIRST_USER}'
"""


def conditional_unpivot(spark: SparkSession, folder: str, name: str = FIRST_USER) -> DataFrame:
    """Only the URL for ``name``'s clicks; user, URL and timestamp for others."""
    return shape.conditional_unpivot(page_views(spark, folder), name)


RENDER = "'Event{user=''' || user_name || ''', url=''' || coalesce(url, 'null') || ''', timestamp=' || CAST(ts_ms AS VARCHAR) || '}'"

CONDITIONAL_EMIT_SQL = f"""
SELECT seq, 1 AS pos, user_name || 'clicks ' || coalesce(url, 'null') AS value
FROM page_views WHERE user_name = '{FIRST_USER}'
UNION ALL SELECT seq, 1, user_name FROM page_views WHERE user_name = '{SECOND_USER}'
UNION ALL SELECT seq, CASE WHEN user_name IN ('{FIRST_USER}', '{SECOND_USER}') THEN 2 ELSE 1 END,
       {RENDER} FROM page_views
"""


def conditional_emit(
    spark: SparkSession, folder: str, first: str = FIRST_USER, second: str = SECOND_USER
) -> DataFrame:
    """A message for two given users' clicks, then every click's rendered text."""
    return shape.conditional_emit(page_views(spark, folder), first, second)


RENDER_CLICKS_SQL = f"SELECT seq, {RENDER} AS value FROM page_views"


def render_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Each click as ``Event{user='U', url='L', timestamp=N}``, unescaped."""
    return page_views(spark, folder).select("seq", render_click().alias("value"))


LABELLED_OUTPUT_SQL = "SELECT 'clicks' AS label, * FROM page_views"


def labelled_output(spark: SparkSession, folder: str, label: str = "clicks") -> DataFrame:
    """Every click with a fixed label column in front."""
    return shape.labelled(page_views(spark, folder).select(*VIEW_COLUMNS), label)


TIME_FLOOR_FORMAT_SQL = """
SELECT seq, strftime(make_timestamp((ts_ms - (ts_ms % 5 + 5) % 5) * 1000), '%Y-%m-%d %H:%M:%S.%g') AS ts_text
FROM page_views
"""


def time_floor_format(spark: SparkSession, folder: str, step_ms: int = 5) -> DataFrame:
    """Event time floored to a multiple of ``step_ms`` ms, as UTC text with milliseconds."""
    return page_views(spark, folder).select("seq", floor_text("ts_ms", step_ms).alias("ts_text"))


EVENT_TIME_ASSIGN_SQL = "SELECT seq, ts_ms, make_timestamp(ts_ms * 1000) AS event_ts FROM page_views"


def event_time_assign(spark: SparkSession, folder: str) -> DataFrame:
    """Each click's epoch-millisecond field as its event-time timestamp."""
    return page_views(spark, folder).select("seq", "ts_ms", event_ts("ts_ms").alias("event_ts"))


TUMBLING_WINDOW_ASSIGN_SQL = """
SELECT seq, ts_ms, ts_ms - ((ts_ms % 5000) + 5000) % 5000 AS window_start_ms,
       ts_ms - ((ts_ms % 5000) + 5000) % 5000 + 5000 AS window_end_ms
FROM page_views
"""


def tumbling_window_assign(spark: SparkSession, folder: str, size_ms: int = 5000) -> DataFrame:
    """Each click's epoch-aligned, half-open tumbling window [start, start + size)."""
    start = window_start("ts_ms", size_ms)
    return page_views(spark, folder).select(
        "seq", "ts_ms", start.alias("window_start_ms"), (start + F.lit(size_ms)).alias("window_end_ms")
    )


URL_LENGTH_RICH_MAP_SQL = r"""
SELECT seq, CAST(length(url) + length(regexp_replace(url, '[^\x{10000}-\x{10FFFF}]', '', 'g')) AS INTEGER) AS url_length
FROM page_views
"""


def url_length_rich_map(spark: SparkSession, folder: str) -> DataFrame:
    """Each click's URL length in UTF-16 units, computed by tasks with setup and teardown."""
    return shape.url_length_rich_map(page_views(spark, folder))


SPLIT_BY_FILTER_SQL = f"""
SELECT '{FIRST_USER}' AS label, seq, user_name, url, ts_ms FROM page_views WHERE user_name = '{FIRST_USER}'
UNION ALL
SELECT '{SECOND_USER}', seq, user_name, url, ts_ms FROM page_views WHERE user_name = '{SECOND_USER}'
"""


# Columns of written branches and routes, which may have no rows to take a schema from.
CLICK_SCHEMA = "seq bigint, user_name string, url string, ts_ms bigint"


def labelled_branches(views: DataFrame) -> DataFrame:
    user = F.col("user_name")
    return shape.branches(
        views.select("seq", "user_name", "url", "ts_ms"),
        [(FIRST_USER, user == F.lit(FIRST_USER)), (SECOND_USER, user == F.lit(SECOND_USER))],
    )


def split_by_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks split into labelled branches by independent predicates, from one
    scan; each branch is written to its own folder (``label=<name>``) of a new
    run folder, and the branches are returned as one table."""
    out = run_dir(spark, "split_by_filter")
    labelled_branches(page_views(spark, folder)).write.partitionBy("label").parquet(out)
    return spark.read.schema(f"label string, {CLICK_SCHEMA}").parquet(out).select("label", "seq", "user_name", "url", "ts_ms")


ROUTE_SIDE_OUTPUTS_SQL = f"""
SELECT CASE WHEN user_name = '{FIRST_USER}' THEN 'a' WHEN user_name = '{SECOND_USER}' THEN 'b' ELSE 'main' END AS route,
       seq, user_name, url, ts_ms
FROM page_views
"""


def routed_views(views: DataFrame, first: str = FIRST_USER, second: str = SECOND_USER) -> DataFrame:
    user = F.col("user_name")
    clicks = views.select("seq", "user_name", "url", "ts_ms").withColumn("event_ts", event_ts())
    routed = shape.route(clicks, [("a", user == F.lit(first)), ("b", user == F.lit(second))])
    return routed.select("route", "seq", "user_name", "url", "ts_ms")


def write_side_outputs(spark: SparkSession, folder: str, out: str) -> None:
    """Write each route ('a', 'b', 'main') to its own folder ``out/route=<name>``."""
    shape.write_routes(routed_views(page_views(spark, folder)), out)


def route_side_outputs(spark: SparkSession, folder: str) -> DataFrame:
    """Each click to exactly one output: 'a' for the first user, 'b' for the
    second, else 'main'. The outputs are written to their own folders of a new
    run folder and returned together."""
    out = run_dir(spark, "route_side_outputs")
    write_side_outputs(spark, folder, out)
    return spark.read.schema(f"route string, {CLICK_SCHEMA}").parquet(out).select("route", "seq", "user_name", "url", "ts_ms")


UNION_ALL_STREAMS_SQL = "SELECT * FROM page_views"


def union_all_streams(spark: SparkSession, folder: str) -> DataFrame:
    """The two collector feeds, read as two inputs, merged with every row kept."""
    views = page_views(spark, folder).select(*VIEW_COLUMNS)
    edge_a = views.where(F.col("stream") == "edge-a")
    edge_b = views.where(F.col("stream") == "edge-b")
    return edge_a.unionByName(edge_b)
