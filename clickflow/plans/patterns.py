"""Behaviour rules over user actions: rule in force, two-step pattern matches,
daily match counts, and the windowed join of page views with actions.

``user_actions`` rows identical in every column are one action (a replayed
batch), and such copies share ``action_seq``. A user's actions are ordered by
``ts_ms`` then ``action_seq``. Actions compare exactly; a null action matches
nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.functions.time import utc_date, window_start
from clickflow.operators import prefix
from clickflow.operators.asof import rule_in_force as attach_rule
from clickflow.operators.running import keyed
from clickflow.sources.tables import read_table

ACTION_ORDER = ("ts_ms", "action_seq")
RULE_COLUMNS = ("rule_id", "action1", "action2")


def user_actions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "user_actions")


def behavior_rules(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "behavior_rules")


# DuckDB: the rule in force for each distinct action (largest valid_from <= t, then largest id).
IN_FORCE_SQL = """
WITH a AS (SELECT DISTINCT action_seq, user_id, action, ts_ms FROM user_actions),
r AS (
  SELECT a.*, (SELECT max({'f': valid_from_ms, 'id': rule_id, 'a1': action1, 'a2': action2})
               FROM behavior_rules WHERE valid_from_ms <= a.ts_ms) AS rule
  FROM a
)
SELECT action_seq, user_id, action, ts_ms, rule.id AS rule_id, rule.a1 AS action1, rule.a2 AS action2 FROM r
"""

RULE_IN_FORCE_SQL = IN_FORCE_SQL


def distinct_actions(actions: DataFrame) -> DataFrame:
    """One row per action: replayed copies share ``action_seq`` and every column."""
    return actions.dropDuplicates(["action_seq"])


def rule_in_force(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct action with the behaviour rule in force at its time."""
    actions = distinct_actions(user_actions(spark, folder).select("action_seq", "user_id", "action", "ts_ms"))
    rules = behavior_rules(spark, folder).select("rule_id", "valid_from_ms", "action1", "action2")
    out = attach_rule(actions, rules, "ts_ms", ["action1", "action2"], row_id="action_seq")
    return out.select("action_seq", "user_id", "action", "ts_ms", *RULE_COLUMNS)


BROADCAST_PATTERN_MATCH_SQL = f"""
WITH a AS (SELECT DISTINCT action_seq, user_id, action, ts_ms FROM user_actions),
p AS (
  SELECT *, lag(action) OVER w AS prev_action, lag(action_seq) OVER w AS prev_action_seq
  FROM a WINDOW w AS (PARTITION BY user_id ORDER BY ts_ms, action_seq)
),
r AS (
  SELECT p.*, (SELECT max({{'f': valid_from_ms, 'id': rule_id, 'a1': action1, 'a2': action2}})
               FROM behavior_rules WHERE valid_from_ms <= p.ts_ms) AS rule
  FROM p
)
SELECT user_id, action_seq, prev_action_seq, rule.id AS rule_id, rule.a1 AS action1, rule.a2 AS action2
FROM r WHERE rule.a1 = prev_action AND rule.a2 = action
"""


def pattern_matches(actions: DataFrame, rules: DataFrame) -> DataFrame:
    """Actions whose user's previous action and own action form the rule in force.

    The previous action comes from a per-user scan in (ts_ms, action_seq)
    order, before any rule is looked at: it counts even when no rule was in
    force at its time. Replayed copies are adjacent in that order, so a copy
    whose previous action is itself is dropped instead of de-duplicating in
    a separate shuffle.
    """
    prev = F.struct(F.col("action_seq").alias("seq"), F.col("action").alias("action"))
    scanned = keyed(
        actions, [prefix.previous_row("_prev", ACTION_ORDER, prev)], key="user_id", order=ACTION_ORDER
    )
    first_copies = scanned.where(
        F.col("_prev").isNull() | (F.col("_prev")["seq"] != F.col("action_seq"))
    )
    with_rule = attach_rule(first_copies, rules, "ts_ms", ["action1", "action2"], row_id="action_seq")
    matched = with_rule.where(
        (F.col("action1") == F.col("_prev")["action"]) & (F.col("action2") == F.col("action"))
    )
    return matched.select(
        "user_id",
        "action_seq",
        F.col("_prev")["seq"].alias("prev_action_seq"),
        "rule_id",
        "action1",
        "action2",
        "ts_ms",
    )


def broadcast_pattern_match(spark: SparkSession, folder: str) -> DataFrame:
    """Users' two-step behaviour patterns matching the rule in force."""
    actions = user_actions(spark, folder).select("action_seq", "user_id", "action", "ts_ms")
    rules = behavior_rules(spark, folder).select("rule_id", "valid_from_ms", "action1", "action2")
    return pattern_matches(actions, rules).drop("ts_ms")


RULE_MATCH_COUNTS_SQL = f"""
WITH m AS (
  SELECT * FROM (
    WITH a AS (SELECT DISTINCT action_seq, user_id, action, ts_ms FROM user_actions),
    p AS (
      SELECT *, lag(action) OVER w AS prev_action
      FROM a WINDOW w AS (PARTITION BY user_id ORDER BY ts_ms, action_seq)
    )
    SELECT p.*, (SELECT max({{'f': valid_from_ms, 'id': rule_id, 'a1': action1, 'a2': action2}})
                 FROM behavior_rules WHERE valid_from_ms <= p.ts_ms) AS rule
    FROM p
  ) WHERE rule.a1 = prev_action AND rule.a2 = action
)
SELECT rule.id AS rule_id, CAST(make_timestamp(ts_ms * 1000) AS DATE) AS match_date,
       count(*) AS matches, count(DISTINCT user_id) AS users
FROM m GROUP BY 1, 2
"""


def rule_match_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Daily number of pattern matches and matching users per rule."""
    actions = user_actions(spark, folder).select("action_seq", "user_id", "action", "ts_ms")
    rules = behavior_rules(spark, folder).select("rule_id", "valid_from_ms", "action1", "action2")
    matches = pattern_matches(actions, rules)
    return matches.groupBy("rule_id", utc_date("ts_ms").alias("match_date")).agg(
        F.count(F.lit(1)).alias("matches"), F.countDistinct("user_id").alias("users")
    )


JOIN_WINDOW_MS = 5000

TUMBLING_WINDOW_JOIN_SQL = f"""
SELECT v.ts_ms - ((v.ts_ms % {JOIN_WINDOW_MS}) + {JOIN_WINDOW_MS}) % {JOIN_WINDOW_MS} AS window_start_ms,
       v.user_name, v.seq, v.ts_ms AS view_ts_ms, a.action_seq, a.action, a.ts_ms AS action_ts_ms
FROM page_views v JOIN user_actions a
  ON v.user_name = a.user_id
 AND v.ts_ms - ((v.ts_ms % {JOIN_WINDOW_MS}) + {JOIN_WINDOW_MS}) % {JOIN_WINDOW_MS}
   = a.ts_ms - ((a.ts_ms % {JOIN_WINDOW_MS}) + {JOIN_WINDOW_MS}) % {JOIN_WINDOW_MS}
"""


def window_join(views: DataFrame, actions: DataFrame, size_ms: int = JOIN_WINDOW_MS) -> DataFrame:
    """Inner equi-join on (user, tumbling window): every pair in the same window.

    Not an interval join: rows 1 ms apart across a window edge do not pair.
    The join key includes the window, so a hot user is spread over all of
    its windows rather than one partition.
    """
    v = views.select(
        window_start("ts_ms", size_ms).alias("window_start_ms"),
        "user_name",
        "seq",
        F.col("ts_ms").alias("view_ts_ms"),
    )
    a = actions.select(
        window_start("ts_ms", size_ms).alias("_w"),
        F.col("user_id"),
        "action_seq",
        "action",
        F.col("ts_ms").alias("action_ts_ms"),
    )
    joined = v.join(a, (v["user_name"] == a["user_id"]) & (v["window_start_ms"] == a["_w"]), "inner")
    return joined.select(
        "window_start_ms", "user_name", "seq", "view_ts_ms", "action_seq", "action", "action_ts_ms"
    )


def tumbling_window_join(spark: SparkSession, folder: str, size_ms: int = JOIN_WINDOW_MS) -> DataFrame:
    """Each page view paired with each action of the same user in the same window."""
    views = read_table(spark, folder, "page_views").select("seq", "user_name", "ts_ms")
    actions = user_actions(spark, folder).select("action_seq", "user_id", "action", "ts_ms")
    return window_join(views, actions, size_ms)
