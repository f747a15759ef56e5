"""Remind users of a basket that they left.

A user's basket and purchase actions form a session that ends when none follows
within the wait. A session whose last action is a basket was left, and the
watermark closes it whether or not the user acts again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.functions.time import event_ts
from clickflow.session import run_dir
from clickflow.sources.tables import stream_table
from clickflow.streaming.jobs import _finish
from clickflow.streaming.runner import use_rocksdb_state

WAIT_MS = 3_600_000
REMINDERS = "action_seq bigint, user_id string, basket_ms bigint, remind_ms bigint"

# Baskets after which the user's next basket or purchase comes too late or never (DuckDB, over the same tables).
ABANDONED_BASKETS_SQL = f"""
WITH a AS (
  SELECT *, lead(ts_ms) OVER (PARTITION BY user_id ORDER BY ts_ms, action_seq) AS next_ms
  FROM (SELECT DISTINCT action_seq, user_id, action, ts_ms FROM user_actions WHERE action IN ('basket', 'purchase'))
)
SELECT action_seq, user_id, ts_ms AS basket_ms, ts_ms + {WAIT_MS} AS remind_ms
FROM a
WHERE action = 'basket' AND coalesce(next_ms > ts_ms + {WAIT_MS}, true)
  AND ts_ms + {WAIT_MS} < (SELECT max(ts_ms) FROM user_actions)
"""


def run_basket_reminders(spark, source, out, wait_ms=WAIT_MS, max_files=None, trigger_s=None):
    """Append one reminder to ``out/table`` for each basket left for longer than ``wait_ms``.

    Actions arrive in order of ``ts_ms``. The state holds the last action of each
    open session, and sessions are merged before the shuffle as well, so a busy
    user costs no more than others.
    """
    use_rocksdb_state(spark)
    spark.conf.set("spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition", "true")
    actions = (
        stream_table(spark, source, "user_actions", max_files)
        .select("user_id", "ts_ms", "action_seq", "action", event_ts("ts_ms").alias("event_ts"))
        # One behind the latest action, as more actions of the same millisecond may follow.
        .withWatermark("event_ts", "1 millisecond")
    )
    # All actions move the watermark. A plain filter on the action would run before it is taken, so this one names the time.
    orders = actions.where(F.when(F.col("action").isin("basket", "purchase"), F.col("event_ts")).isNotNull())
    # An action exactly one wait later still joins the session.
    sessions = orders.groupBy("user_id", F.session_window("event_ts", f"{wait_ms} milliseconds")).agg(
        F.max(F.struct("ts_ms", "action_seq", "action")).alias("last")
    )
    reminders = sessions.where("last.action = 'basket'").select(
        "last.action_seq", "user_id", F.col("last.ts_ms").alias("basket_ms"), (F.col("last.ts_ms") + wait_ms).alias("remind_ms")
    )
    return _finish(reminders.writeStream.outputMode("append").format("parquet").option("path", f"{out}/table"), out, trigger_s)


def abandoned_baskets(spark: SparkSession, folder: str) -> DataFrame:
    """All reminders that are due before the latest action in ``folder``, read as a stream."""
    out = run_dir(spark, "abandoned_baskets")
    run_basket_reminders(spark, folder, out)
    return spark.read.schema(REMINDERS).parquet(f"{out}/table")
