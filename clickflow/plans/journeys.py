"""How users move through the site: visits, the way to payment, credited pages and returning users.

None of these jobs gathers a user's rows in one task: a busy user is spread
over ranges of time, or reduced to one row per day before rows are joined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.functions.time import utc_date
from clickflow.operators import prefix
from clickflow.operators.accumulate import Digest, accumulated
from clickflow.operators.leading import leading_events
from clickflow.operators.running import keyed
from clickflow.plans.patterns import ACTION_ORDER, distinct_actions, user_actions
from clickflow.plans.profiles import first_deliveries, page_views

EVENT_ORDER = ("ts_ms", "seq")

#: Time without activity that ends a visit.
VISIT_GAP_MS = 3_600_000

CLICK_SESSIONS_SQL = f"""
WITH v AS (
  SELECT * FROM page_views QUALIFY row_number() OVER (PARTITION BY event_uid ORDER BY recv_ms, seq) = 1
), f AS (
  SELECT *, coalesce(ts_ms - lag(ts_ms) OVER w >= {VISIT_GAP_MS}, true) AS fresh
  FROM v WINDOW w AS (PARTITION BY user_name ORDER BY ts_ms, seq)
), s AS (
  SELECT *, sum(fresh::INT) OVER (PARTITION BY user_name ORDER BY ts_ms, seq) AS visit FROM f
)
SELECT user_name, min(ts_ms) AS start_ms, max(ts_ms) AS end_ms, count(*) AS views,
       first(url ORDER BY ts_ms, seq) AS entry_url, last(url ORDER BY ts_ms, seq) AS exit_url
FROM s GROUP BY user_name, visit
"""


def sessions(views: DataFrame, gap_ms: int = VISIT_GAP_MS) -> DataFrame:
    """One row per visit; a view ``gap_ms`` or more after the user's view before it starts a new one."""
    before = F.struct(F.col("ts_ms").alias("at"))
    rows = keyed(views, [prefix.previous_row("_before", EVENT_ORDER, before)], order=EVENT_ORDER)
    # A difference beyond 64 bits is null and counts as a gap, as does a missing view before.
    fresh = F.coalesce(F.try_subtract("ts_ms", F.col("_before")["at"]) >= gap_ms, F.lit(True))
    numbered = keyed(
        rows.withColumn("_fresh", fresh.cast("long")), [prefix.running_sum("_visit", F.col("_fresh"))], order=EVENT_ORDER
    )
    order = F.struct(*EVENT_ORDER)
    return numbered.groupBy("user_name", "_visit").agg(
        F.min("ts_ms").alias("start_ms"),
        F.max("ts_ms").alias("end_ms"),
        F.count(F.lit(1)).alias("views"),
        F.min_by("url", order).alias("entry_url"),
        F.max_by("url", order).alias("exit_url"),
    ).drop("_visit")


def click_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's visits with entry and exit page; a redelivered view counts once."""
    return sessions(first_deliveries(page_views(spark, folder)).select("seq", "user_name", "url", "ts_ms"))


#: Actions on the way to payment, in order.
FUNNEL = ("signin", "browse", "basket", "purchase", "payment")

PURCHASE_FUNNEL_SQL = """
WITH p AS (
  SELECT CAST(make_timestamp(ts_ms * 1000) AS DATE) AS action_date, user_id,
         string_agg(CASE action WHEN 'signin' THEN '1' WHEN 'browse' THEN '2' WHEN 'basket' THEN '3'
                                WHEN 'purchase' THEN '4' WHEN 'payment' THEN '5' ELSE '0' END,
                    '' ORDER BY ts_ms, action_seq) AS path
  FROM user_actions GROUP BY 1, 2
), s(step, action, pattern) AS (
  VALUES (1, 'signin', '%1%'), (2, 'browse', '%1%2%'), (3, 'basket', '%1%2%3%'),
         (4, 'purchase', '%1%2%3%4%'), (5, 'payment', '%1%2%3%4%5%')
)
SELECT action_date, step, action, count(*) FILTER (path LIKE pattern) AS users
FROM p CROSS JOIN s GROUP BY action_date, step, action
"""


def funnel(actions: DataFrame, steps: Sequence[str] = FUNNEL) -> DataFrame:
    """Per UTC date and step, the users who took the steps up to it in order that day.

    Taking each step as early as possible is best, so one row per user and day
    suffices: the steps taken so far and when the last one was.
    """
    key = ["action_date", "user_id"]
    rows = actions.select(utc_date("ts_ms").alias("action_date"), "user_id", "action", F.struct("ts_ms", "action_seq").alias("at"))
    reached = rows.where(F.col("action") == steps[0]).groupBy(key).agg(F.min("at").alias("last"), F.lit(1).alias("taken"))
    for number, name in enumerate(steps[1:], 2):
        step = rows.where(F.col("action") == name).select(*(F.col(c).alias(f"_{c}") for c in key), "at")
        later = (F.col("action_date") == F.col("_action_date")) & (F.col("user_id") == F.col("_user_id")) & (F.col("at") > F.col("last"))
        reached = reached.join(step, later, "left").groupBy(key).agg(
            F.min("at").alias("last"), F.max(F.when(F.col("at").isNotNull(), number).otherwise(F.col("taken"))).alias("taken")
        )
    counts = (
        reached.select("action_date", F.explode(F.sequence(F.lit(1), "taken")).alias("step"))
        .groupBy("action_date", "step")
        .agg(F.count(F.lit(1)).alias("users"))
    )
    names = F.array(*map(F.lit, steps))
    days = rows.select("action_date").distinct().select("action_date", F.posexplode(names).alias("step", "action"))
    return (
        days.withColumn("step", F.col("step") + 1)
        .join(counts, ["action_date", "step"], "left")
        .select("action_date", "step", "action", F.coalesce("users", F.lit(0)).alias("users"))
    )


def purchase_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Per day, how many users get from signing in to payment, step by step."""
    return funnel(user_actions(spark, folder))


PURCHASE_LAST_PAGE_SQL = """
WITH p AS (SELECT DISTINCT action_seq, user_id, ts_ms FROM user_actions WHERE action = 'purchase')
SELECT p.action_seq, p.user_id, p.ts_ms AS action_ts_ms, v.ts_ms AS view_ts_ms, v.url
FROM p LEFT JOIN page_views v ON v.user_name = p.user_id AND v.ts_ms <= p.ts_ms
QUALIFY row_number() OVER (PARTITION BY p.action_seq ORDER BY v.ts_ms DESC NULLS LAST, v.seq DESC) = 1
"""


def last_page_before(actions: DataFrame, views: DataFrame) -> DataFrame:
    """Each action with its user's last page view at or before it, nulls if there is none.

    Views and actions run through one scan in event order, views first at
    equal times, that carries the latest view along.
    """
    seen = views.select("user_name", "ts_ms", F.lit(0).alias("kind"), "seq", F.struct("ts_ms", "seq", "url").alias("view"))
    asked = actions.select(
        F.col("user_id").alias("user_name"), "ts_ms", F.lit(1).alias("kind"), F.col("action_seq").alias("seq"),
        F.lit(None).cast(seen.schema["view"].dataType).alias("view"),
    )
    events = keyed(seen.unionByName(asked), [prefix.running_max("last", F.col("view"))], order=("ts_ms", "kind", "seq"))
    return events.where("kind = 1").select(
        F.col("seq").alias("action_seq"), F.col("user_name").alias("user_id"), F.col("ts_ms").alias("action_ts_ms"),
        F.col("last.ts_ms").alias("view_ts_ms"), F.col("last.url").alias("url"),
    )


def purchase_last_page(spark: SparkSession, folder: str) -> DataFrame:
    """Each purchase with the page its user viewed last before it."""
    purchases = user_actions(spark, folder).where(F.col("action") == "purchase")
    return last_page_before(distinct_actions(purchases), page_views(spark, folder))


#: Actions that share in a purchase: so many of the last ones, within so long a time.
PURCHASE_STEPS = 5
PURCHASE_LOOKBACK_MS = 3_600_000

PURCHASE_STEPS_SQL = f"""
WITH a AS (
  SELECT *, row_number() OVER w AS i, count(*) FILTER (action = 'purchase') OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS bought
  FROM (SELECT DISTINCT action_seq, user_id, action, ts_ms FROM user_actions)
  WINDOW w AS (PARTITION BY user_id ORDER BY ts_ms, action_seq)
)
SELECT p.user_id, p.action_seq AS purchase_seq, CAST(p.i - s.i AS INTEGER) AS step, s.action_seq, s.action, p.ts_ms - s.ts_ms AS before_ms
FROM a p JOIN a s ON s.user_id = p.user_id AND s.bought = p.bought AND s.i BETWEEN p.i - {PURCHASE_STEPS} AND p.i - 1
WHERE p.action = 'purchase' AND p.ts_ms - s.ts_ms <= {PURCHASE_LOOKBACK_MS}
"""


def purchase_steps(spark: SparkSession, folder: str) -> DataFrame:
    """The actions that led to each purchase: up to five since the last purchase, at most an hour before it."""
    actions = distinct_actions(user_actions(spark, folder).select("action_seq", "user_id", "action", "ts_ms"))
    found = leading_events(actions, "user_id", "action", "ts_ms", "action_seq", "purchase", PURCHASE_STEPS, PURCHASE_LOOKBACK_MS)
    return found.withColumnsRenamed({"goal_id": "purchase_seq", "id": "action_seq", "event": "action"})


USER_RETENTION_SQL = """
WITH d AS (SELECT DISTINCT user_name, CAST(make_timestamp(ts_ms * 1000) AS DATE) AS active FROM page_views),
c AS (SELECT active, min(active) OVER (PARTITION BY user_name) AS cohort_date FROM d)
SELECT cohort_date, CAST(active - cohort_date AS INTEGER) AS day, count(*) AS users FROM c GROUP BY 1, 2
"""


def retention(views: DataFrame) -> DataFrame:
    """Per day of first activity and days since, the users active then."""
    days = views.select("user_name", utc_date("ts_ms").alias("active")).distinct()
    first = days.groupBy("user_name").agg(F.min("active").alias("cohort_date"))
    return (
        days.join(first, "user_name")
        .groupBy("cohort_date", F.datediff("active", "cohort_date").alias("day"))
        .agg(F.count(F.lit(1)).alias("users"))
    )


def user_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Of the users first seen on each day, how many come back on each later day."""
    return retention(page_views(spark, folder))


ACTION_PATH_FLOW_SQL = """
WITH a AS (
  SELECT *, epoch_ms(ts_ms)::DATE AS action_date
  FROM (SELECT DISTINCT action_seq, user_id, action, ts_ms FROM user_actions WHERE action IS NOT NULL)
), f AS (
  SELECT *, action = 'signin' OR coalesce(action_date <> lag(action_date) OVER w, true) AS fresh
  FROM a WINDOW w AS (PARTITION BY user_id ORDER BY ts_ms, action_seq)
), p AS (
  SELECT *, sum(fresh::INT) OVER (PARTITION BY user_id ORDER BY ts_ms, action_seq) AS path FROM f
), s AS (
  SELECT *, row_number() OVER w AS step, lead(action) OVER w AS next_action
  FROM p WINDOW w AS (PARTITION BY user_id, path ORDER BY ts_ms, action_seq)
)
SELECT action_date, step, action, next_action, count(*) AS paths FROM s GROUP BY ALL
"""


def path_flow(actions: DataFrame, start: str = "signin") -> DataFrame:
    """How many paths go on from an action at a step to which next one, and how many end there (null).

    A path starts at a user's first action of a date and at every ``start``.
    """
    this = F.struct("action", utc_date("ts_ms").alias("action_date"))
    rows = keyed(actions, [prefix.previous_row("_before", ACTION_ORDER, this), prefix.running_count("_n")], "user_id", ACTION_ORDER)
    dated = rows.withColumn("action_date", utc_date("ts_ms"))
    fresh = (F.col("action") == start) | ~F.col("action_date").eqNullSafe(F.col("_before")["action_date"])
    started = dated.withColumn("_start", F.when(fresh | F.col("_before").isNull(), F.col("_n")))
    placed = keyed(started, [prefix.running_max("_first", F.col("_start"))], "user_id", ACTION_ORDER)
    steps = placed.withColumn("step", F.col("_n") - F.col("_first") + 1)
    # An action that does not start a path tells where the one before it went on to. The others at that step ended.
    went_on = steps.filter("step > 1").select(
        "action_date", (F.col("step") - 1).alias("step"), F.col("_before")["action"].alias("action"), F.col("action").alias("next_action")
    )
    flows = went_on.groupBy("action_date", "step", "action", "next_action").agg(F.count(F.lit(1)).alias("paths"))
    place = ["action_date", "step", "action"]
    all_paths = steps.groupBy(*place).agg(F.count(F.lit(1)).alias("paths"))
    gone = flows.groupBy(*place).agg((-F.sum("paths")).alias("paths"))
    ended = all_paths.unionByName(gone).groupBy(*place).agg(F.sum("paths").alias("paths")).filter("paths > 0")
    return flows.unionByName(ended.withColumn("next_action", F.lit(None).cast("string")))


def action_path_flow(spark: SparkSession, folder: str) -> DataFrame:
    """The paths that users take through each day, step by step."""
    actions = user_actions(spark, folder).select("action_seq", "user_id", "action", "ts_ms").filter("action IS NOT NULL")
    return path_flow(distinct_actions(actions))


# Exact counts, and for each estimate the bounds that a rank error of one percent allows.
PAGE_DWELL_BOUNDS_SQL = f"""
WITH v AS (
  SELECT * FROM page_views QUALIFY row_number() OVER (PARTITION BY event_uid ORDER BY recv_ms, seq) = 1
), d AS (
  SELECT url, lead(ts_ms) OVER (PARTITION BY user_name ORDER BY ts_ms, seq) - ts_ms AS dwell FROM v
), l AS (
  SELECT url, count(*) AS n, list(dwell ORDER BY dwell) AS d FROM d
  WHERE url IS NOT NULL AND dwell < {VISIT_GAP_MS} GROUP BY url
)
SELECT url, n,
       d[greatest(1, floor(0.49::DECIMAL(3,2) * n))::INT] AS median_low, d[ceil(0.51::DECIMAL(3,2) * n)::INT] AS median_high,
       d[greatest(1, floor(0.89::DECIMAL(3,2) * n))::INT] AS p90_low, d[ceil(0.91::DECIMAL(3,2) * n)::INT] AS p90_high
FROM l
"""


def page_dwell_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Median and 90th percentile of the time until the user's next view, for each page.

    A redelivered view counts once; a pause of an hour or more is no dwell time.
    """
    views = first_deliveries(page_views(spark, folder)).select("seq", "user_name", "url", "ts_ms")
    rows = keyed(views, [prefix.previous_row("_before", EVENT_ORDER, F.struct("url", "ts_ms"))], order=EVENT_ORDER)
    dwell = rows.select(F.col("_before")["url"].alias("url"), F.try_subtract("ts_ms", F.col("_before")["ts_ms"]).alias("dwell"))
    timed = dwell.filter(F.col("url").isNotNull() & (F.col("dwell") < VISIT_GAP_MS))
    return accumulated(timed, "url", "dwell", Digest({"median_ms": 0.5, "p90_ms": 0.9}, "timed_views"))
