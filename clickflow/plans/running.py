"""Per-user and global running aggregates over page views, in arrival order.

Arrival order is ``recv_ms`` then ``seq``; every row counts, redeliveries
included, and user names compare exactly. Each job returns one row per page
view unless stated otherwise. The ``*_SQL`` constants state each result as a
plain window query for DuckDB over the same tables; the tests compare them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickflow.operators import prefix
from clickflow.operators.prefix import BUCKET
from clickflow.operators.running import (
    ARRIVAL,
    bucketed,
    global_,
    keyed,
    max_by_earliest,
    recent_history,
)
from clickflow.sources.tables import read_table

CUM = "PARTITION BY user_name ORDER BY recv_ms, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"


def page_views(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "page_views")


# --------------------------------------------------------------------------- counts

RUNNING_USER_COUNT_SQL = f"""
SELECT seq, user_name, count(*) OVER ({CUM}) AS running_count FROM page_views
"""


def running_user_count(spark: SparkSession, folder: str) -> DataFrame:
    """After each click, how many clicks its user has made so far."""
    views = page_views(spark, folder).select("seq", "user_name", "recv_ms")
    out = keyed(views, [prefix.running_count("running_count")])
    return out.select("seq", "user_name", "running_count")


GLOBAL_RUNNING_COUNT_SQL = """
SELECT seq, row_number() OVER (ORDER BY recv_ms, seq) AS global_count FROM page_views
"""


def global_running_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number every click 1..N in arrival order across all users."""
    views = page_views(spark, folder).select("seq", "recv_ms")
    out = global_(views, [prefix.running_count("global_count")])
    return out.select("seq", "global_count")


MOST_ACTIVE_USER_SQL = f"""
WITH c AS (
  SELECT seq, recv_ms, user_name, count(*) OVER ({CUM}) AS n FROM page_views
), l AS (
  SELECT seq, max({{'n': n, 'r': recv_ms, 's': seq, 'u': user_name}})
         OVER (ORDER BY recv_ms, seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS best
  FROM c
)
SELECT seq, best.u AS leader_user, best.n AS leader_count FROM l
"""


def most_active_user(spark: SparkSession, folder: str) -> DataFrame:
    """After each click, the user with the most clicks so far.

    On a tie the user who reached that count most recently leads: the leader
    is the largest (running count, recv_ms, seq) seen so far. Two scans: the
    per-user running count, then a global running maximum. One aggregation
    per (user, bucket) yields both the count and the last arrival; the
    global scan's per-bucket leaders come from those summaries (a user's
    best row in a bucket is its last one there), so the rows are not
    aggregated a second time.
    """
    views = bucketed(page_views(spark, folder).select("seq", "user_name", "recv_ms"))
    count = prefix.running_count("n")
    per_user = views.groupBy("user_name", BUCKET).agg(
        count.bucket.alias("_b_n"), F.max(F.struct("recv_ms", "seq")).alias("_last")
    )
    counted = keyed(views, [count], summary=per_user.drop("_last"))
    before = Window.partitionBy("user_name").orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, 0)
    bucket_best = per_user.select(
        BUCKET,
        F.struct(
            F.sum("_b_n").over(before).alias("n"),
            F.col("_last.recv_ms"),
            F.col("_last.seq"),
            F.col("user_name").alias("u"),
        ).alias("_best"),
    )
    best = F.struct(F.col("n"), F.col("recv_ms"), F.col("seq"), F.col("user_name").alias("u"))
    leader = prefix.running_max("leader", best)
    summary = bucket_best.groupBy(BUCKET).agg(F.max("_best").alias("_b_leader"))
    led = global_(counted, [leader], summary=summary)
    return led.select(
        "seq",
        F.col("leader")["u"].alias("leader_user"),
        F.col("leader")["n"].alias("leader_count"),
    )


RUNNING_COUNT_LABEL_SQL = f"""
SELECT seq, user_name, 'count: ' || CAST(count(*) OVER ({CUM}) AS VARCHAR) AS label FROM page_views
"""


def running_count_label(spark: SparkSession, folder: str) -> DataFrame:
    """After each click, the user's running count rendered as ``count: N``."""
    views = page_views(spark, folder).select("seq", "user_name", "recv_ms")
    out = keyed(views, [prefix.running_count("n")])
    return out.select(
        "seq", "user_name", F.concat(F.lit("count: "), F.col("n").cast("string")).alias("label")
    )


KEYED_COUNTER_MAP_SQL = f"""
SELECT seq, user_name, MAP([user_name], [count(*) OVER ({CUM})]) AS counters FROM page_views
"""


def keyed_counter_map(spark: SparkSession, folder: str) -> DataFrame:
    """Per click, the user's counter map; its only key is the user name itself."""
    views = page_views(spark, folder).select("seq", "user_name", "recv_ms")
    out = keyed(views, [prefix.running_count("n")])
    return out.select("seq", "user_name", F.create_map(F.col("user_name"), F.col("n")).alias("counters"))


# --------------------------------------------------------------------------- maxima and firsts

RUNNING_MAX_TIMESTAMP_SQL = f"""
SELECT seq, user_name,
       first_value(url) OVER (PARTITION BY user_name ORDER BY recv_ms, seq) AS url,
       max(ts_ms) OVER ({CUM}) AS max_ts_ms
FROM page_views
"""


def running_max_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Per user running maximum of event time; the URL stays the user's first one."""
    views = page_views(spark, folder).select("seq", "user_name", "url", "ts_ms", "recv_ms")
    out = keyed(
        views,
        [
            prefix.first_in_order("first_url", ARRIVAL, F.col("url")),
            prefix.running_max("max_ts_ms", F.col("ts_ms")),
        ],
    )
    return out.select("seq", "user_name", F.col("first_url").alias("url"), "max_ts_ms")


RUNNING_MAX_BY_TIMESTAMP_SQL = f"""
WITH m AS (
  SELECT seq, user_name,
         max({{'t': ts_ms, 'r': -recv_ms, 's': -seq, 'seq': seq, 'url': url}}) OVER ({CUM}) AS best
  FROM page_views
)
SELECT seq, user_name, best.seq AS max_seq, best.url AS url, best.t AS ts_ms FROM m
"""


def running_max_by_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Per user, after each click, the whole click with the latest event time so far.

    Among equal event times the earlier-arriving click wins.
    """
    views = page_views(spark, folder).select("seq", "user_name", "url", "ts_ms", "recv_ms")
    best = max_by_earliest("ts_ms", ARRIVAL, ["seq", "url"]).alias("best")
    out = keyed(views, [prefix.running_max("best", best)])
    return out.select(
        "seq",
        "user_name",
        F.col("best")["seq"].alias("max_seq"),
        F.col("best")["url"].alias("url"),
        F.col("best")["m"].alias("ts_ms"),
    )


RUNNING_MAXIMA_SQL = f"""
SELECT seq, f.user_name, f.url AS first_url, f.max_ts_ms, b.max_seq, b.url AS max_url
FROM ({RUNNING_MAX_TIMESTAMP_SQL}) f JOIN ({RUNNING_MAX_BY_TIMESTAMP_SQL}) b USING (seq)
"""

FIRST_URL_LAST_TS_SQL = """
SELECT seq, user_name,
       first_value(url) OVER (PARTITION BY user_name ORDER BY recv_ms, seq) AS first_url,
       ts_ms AS last_ts_ms
FROM page_views
"""


def first_url_last_ts(spark: SparkSession, folder: str) -> DataFrame:
    """Per click, the user's first URL and the timestamp of the latest-arriving click."""
    views = page_views(spark, folder).select("seq", "user_name", "url", "ts_ms", "recv_ms")
    out = keyed(views, [prefix.first_in_order("first_url", ARRIVAL, F.col("url"))])
    return out.select("seq", "user_name", "first_url", F.col("ts_ms").alias("last_ts_ms"))


KEYED_STATE_TRACE_SQL = f"""
SELECT seq, user_name,
       count(*) OVER ({CUM}) AS history_size,
       count(*) OVER ({CUM}) AS map_count,
       first_value(url) OVER (PARTITION BY user_name ORDER BY recv_ms, seq) AS first_url,
       ts_ms AS last_ts_ms,
       'count: ' || CAST(count(*) OVER ({CUM}) AS VARCHAR) AS label,
       row_number() OVER (ORDER BY recv_ms, seq) AS global_count
FROM page_views
"""


def keyed_state_trace(spark: SparkSession, folder: str) -> DataFrame:
    """The per-user state job in one pass per scope.

    Per user: history size and counter map (both the running count), first
    URL, latest-arriving timestamp and count label; then the global count.
    """
    views = page_views(spark, folder).select("seq", "user_name", "url", "ts_ms", "recv_ms")
    views = bucketed(views)
    per_user = keyed(
        views,
        [
            prefix.running_count("n"),
            prefix.first_in_order("first_url", ARRIVAL, F.col("url")),
        ],
    )
    numbering = prefix.running_count("global_count")
    out = global_(per_user, [numbering], summary=prefix.summarise(views, [], [numbering]))
    return out.select(
        "seq",
        "user_name",
        F.col("n").alias("history_size"),
        F.col("n").alias("map_count"),
        "first_url",
        F.col("ts_ms").alias("last_ts_ms"),
        F.concat(F.lit("count: "), F.col("n").cast("string")).alias("label"),
        "global_count",
    )


# --------------------------------------------------------------------------- previous rows

PREVIOUS_EVENT_SQL = """
SELECT seq, user_name,
       lag(seq) OVER w AS prev_seq, lag(url) OVER w AS prev_url, lag(ts_ms) OVER w AS prev_ts_ms
FROM page_views
WINDOW w AS (PARTITION BY user_name ORDER BY recv_ms, seq)
"""

PREV_FIELDS = ("seq", "url", "ts_ms", "recv_ms")


def _with_previous(views: DataFrame) -> DataFrame:
    prev = F.struct(*[F.col(c) for c in PREV_FIELDS])
    return keyed(views, [prefix.previous_row("prev", ARRIVAL, prev)])


def previous_event(spark: SparkSession, folder: str) -> DataFrame:
    """Each click next to the same user's previous click in arrival order."""
    views = page_views(spark, folder).select("seq", "user_name", "url", "ts_ms", "recv_ms")
    out = _with_previous(views)
    return out.select(
        "seq",
        "user_name",
        F.col("prev")["seq"].alias("prev_seq"),
        F.col("prev")["url"].alias("prev_url"),
        F.col("prev")["ts_ms"].alias("prev_ts_ms"),
    )


PREVIOUS_EVENT_TTL_MS = 3_600_000

PREVIOUS_EVENT_TTL_SQL = f"""
WITH p AS (
  SELECT seq, user_name, recv_ms,
         lag(seq) OVER w AS ps, lag(url) OVER w AS pu, lag(ts_ms) OVER w AS pt, lag(recv_ms) OVER w AS pr
  FROM page_views
  WINDOW w AS (PARTITION BY user_name ORDER BY recv_ms, seq)
)
SELECT seq, user_name,
       CASE WHEN recv_ms - pr < {PREVIOUS_EVENT_TTL_MS} THEN ps END AS prev_seq,
       CASE WHEN recv_ms - pr < {PREVIOUS_EVENT_TTL_MS} THEN pu END AS prev_url,
       CASE WHEN recv_ms - pr < {PREVIOUS_EVENT_TTL_MS} THEN pt END AS prev_ts_ms
FROM p
"""


def previous_event_ttl(
    spark: SparkSession, folder: str, ttl_ms: int = PREVIOUS_EVENT_TTL_MS
) -> DataFrame:
    """As :func:`previous_event`, but the previous click is forgotten after
    ``ttl_ms`` of processing time (recv_ms) without activity of that user.

    Every click refreshes the user's entry, so only the gap to the immediately
    previous click matters.
    """
    views = page_views(spark, folder).select("seq", "user_name", "url", "ts_ms", "recv_ms")
    out = _with_previous(views)
    alive = (F.col("recv_ms") - F.col("prev")["recv_ms"]) < F.lit(ttl_ms)
    return out.select(
        "seq",
        "user_name",
        F.when(alive, F.col("prev")["seq"]).alias("prev_seq"),
        F.when(alive, F.col("prev")["url"]).alias("prev_url"),
        F.when(alive, F.col("prev")["ts_ms"]).alias("prev_ts_ms"),
    )


RECENT_HISTORY_K = 10

RECENT_EVENT_HISTORY_SQL = f"""
SELECT seq, user_name,
       list({{'seq': seq, 'url': url, 'ts_ms': ts_ms}}) OVER (
         PARTITION BY user_name ORDER BY recv_ms, seq
         ROWS BETWEEN {RECENT_HISTORY_K - 1} PRECEDING AND CURRENT ROW) AS history
FROM page_views
"""


def recent_event_history(spark: SparkSession, folder: str, k: int = RECENT_HISTORY_K) -> DataFrame:
    """After each click, the user's last ``k`` clicks up to it, oldest first."""
    views = page_views(spark, folder).select("seq", "user_name", "url", "ts_ms", "recv_ms")
    item = F.struct(F.col("seq"), F.col("url"), F.col("ts_ms"))
    out = recent_history(views, k, item)
    return out.select("seq", "user_name", "history")


# --------------------------------------------------------------------------- averages

EVERY_NTH_N = 5

EVERY_NTH_AVERAGE_TIMESTAMP_SQL = f"""
WITH s AS (
  SELECT user_name, seq,
         count(*) OVER ({CUM}) AS n,
         sum(CAST(ts_ms AS HUGEINT)) OVER ({CUM}) AS total
  FROM page_views
)
SELECT user_name, n, seq, CAST(total // n AS BIGINT) AS avg_ts_ms FROM s WHERE n % {EVERY_NTH_N} = 0
"""


def every_nth_average_timestamp(spark: SparkSession, folder: str, n: int = EVERY_NTH_N) -> DataFrame:
    """On each user's n-th, 2n-th, ... click, the truncated mean event time of
    all the user's clicks so far. Sums are decimal(38,0), so they never overflow.
    """
    views = page_views(spark, folder).select("seq", "user_name", "ts_ms", "recv_ms")
    out = keyed(
        views,
        [
            prefix.running_count("n"),
            prefix.running_sum("total", F.col("ts_ms").cast("decimal(38,0)")),
        ],
    )
    return out.where(F.col("n") % F.lit(n) == 0).select(
        "user_name",
        "n",
        "seq",
        F.expr("CAST(total div n AS BIGINT)").alias("avg_ts_ms"),
    )


# --------------------------------------------------------------------------- final per-user forms

USER_FINAL_STATS_SQL = """
SELECT user_name,
       count(*) AS clicks,
       arg_min({'u': url}, (recv_ms, seq)).u AS first_url,
       arg_max(ts_ms, (recv_ms, seq)) AS last_ts_ms,
       max(ts_ms) AS max_ts_ms,
       arg_max({'u': url}, (ts_ms, -recv_ms, -seq)).u AS max_url,
       CAST(sum(CAST(ts_ms AS HUGEINT)) // count(*) AS BIGINT) AS avg_ts_ms
FROM page_views GROUP BY user_name
"""


def user_final_stats(spark: SparkSession, folder: str) -> DataFrame:
    """One summary row per user, as a single partial aggregation.

    Every figure is an associative aggregate, so map-side partial aggregation
    collapses a hot user before the shuffle.
    """
    views = page_views(spark, folder).select("seq", "user_name", "url", "ts_ms", "recv_ms")
    agg = views.groupBy("user_name").agg(
        F.count(F.lit(1)).alias("clicks"),
        F.min(F.struct("recv_ms", "seq", "url")).alias("_first"),
        F.max(F.struct("recv_ms", "seq", "ts_ms")).alias("_last"),
        F.max(max_by_earliest("ts_ms", ARRIVAL, ["url"])).alias("_max"),
        F.sum(F.col("ts_ms").cast("decimal(38,0)")).alias("_sum"),
    )
    return agg.select(
        "user_name",
        "clicks",
        F.col("_first")["url"].alias("first_url"),
        F.col("_last")["ts_ms"].alias("last_ts_ms"),
        F.col("_max")["m"].alias("max_ts_ms"),
        F.col("_max")["url"].alias("max_url"),
        F.expr("CAST(_sum div clicks AS BIGINT)").alias("avg_ts_ms"),
    )


USER_CLICK_HISTORY_SQL = """
SELECT user_name, count(*) AS clicks,
       list({'seq': seq, 'url': url, 'ts_ms': ts_ms} ORDER BY recv_ms, seq) AS history
FROM page_views GROUP BY user_name
"""


def user_click_history(spark: SparkSession, folder: str) -> DataFrame:
    """Per user, the full list of the user's clicks in arrival order.

    The list is built in arrival buckets: each (user, bucket) chunk is
    collected and sorted by its own task, and only the final concatenation
    of a user's chunks happens in one place. The result row of a user still
    holds all of the user's clicks, so a hot user's row is as large as its
    share of the table.
    """
    views = page_views(spark, folder).select("seq", "user_name", "url", "ts_ms", "recv_ms")
    rows = bucketed(views)
    chunks = rows.groupBy("user_name", BUCKET).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sort_array(
            F.collect_list(F.struct("recv_ms", "seq", F.struct("seq", "url", "ts_ms").alias("c")))
        ).alias("_chunk"),
    )
    per_user = chunks.groupBy("user_name").agg(
        F.sum("_n").alias("clicks"),
        F.sort_array(F.collect_list(F.struct(BUCKET, "_chunk"))).alias("_chunks"),
    )
    history = F.flatten(F.transform("_chunks", lambda c: F.transform(c["_chunk"], lambda x: x["c"])))
    return per_user.select("user_name", F.col("clicks").cast("bigint"), history.alias("history"))


__all__ = [
    "running_user_count",
    "global_running_count",
    "most_active_user",
    "running_count_label",
    "keyed_counter_map",
    "running_max_timestamp",
    "running_max_by_timestamp",
    "first_url_last_ts",
    "keyed_state_trace",
    "previous_event",
    "previous_event_ttl",
    "recent_event_history",
    "every_nth_average_timestamp",
    "user_final_stats",
    "user_click_history",
]


# Every click with its place in its user's history, as the per-user state job saves it.
SAVED_CLICKS_SQL = """
SELECT user_name, row_number() OVER (PARTITION BY user_name ORDER BY recv_ms, seq) AS pos, seq, url, ts_ms FROM page_views
"""
