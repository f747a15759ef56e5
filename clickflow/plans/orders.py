"""Each user's order on its way from basket to payment or refund."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickflow.operators.machine import Machine, followed
from clickflow.plans.patterns import ACTION_ORDER, distinct_actions, user_actions

OPEN_STAGES = ("none", "basket", "paid", "refunded")

#: While an order is placed but not paid, no other can be started.
ORDER_STAGES = Machine(
    start="none",
    moves={
        "basket": dict.fromkeys(OPEN_STAGES, "basket"),
        "purchase": dict.fromkeys(OPEN_STAGES, "ordered"),
        "payment": {"ordered": "paid"},
        "refund": {"paid": "refunded"},
    },
)

# The stage after each action, one action of every user at a time.
ORDER_STAGE_TRACE_SQL = """
WITH RECURSIVE a AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts_ms, action_seq) AS i
  FROM (SELECT DISTINCT action_seq, user_id, action, ts_ms FROM user_actions)
), moves(action, before, after) AS (
  SELECT 'basket', s, 'basket' FROM unnest(['none', 'basket', 'paid', 'refunded']) t(s) UNION ALL
  SELECT 'purchase', s, 'ordered' FROM unnest(['none', 'basket', 'paid', 'refunded']) t(s) UNION ALL
  VALUES ('payment', 'ordered', 'paid'), ('refund', 'paid', 'refunded')
), s AS (
  SELECT 0::BIGINT AS i, user_id, NULL::BIGINT AS action_seq, 'none' AS stage, true AS fits
  FROM (SELECT DISTINCT user_id FROM a)
  UNION ALL
  SELECT a.i, a.user_id, a.action_seq, coalesce(m.after, s.stage),
         m.after IS NOT NULL OR coalesce(a.action NOT IN ('basket', 'purchase', 'payment', 'refund'), true)
  FROM s JOIN a ON a.user_id = s.user_id AND a.i = s.i + 1
  LEFT JOIN moves m ON m.action = a.action AND m.before = s.stage
)
SELECT action_seq, user_id, stage, fits FROM s WHERE i > 0
"""


def order_stage_trace(spark: SparkSession, folder: str) -> DataFrame:
    """The stage of the user's order after each action, and whether the action fits the stage before it."""
    actions = distinct_actions(user_actions(spark, folder).select("action_seq", "user_id", "action", "ts_ms"))
    return followed(actions, ORDER_STAGES, "user_id", "action", ACTION_ORDER).select("action_seq", "user_id", "stage", "fits")
