"""Match behaviour patterns in live actions under rules that arrive as a second stream.

Actions and rules meet in one stateful operator. Users are dealt into key
buckets; a rule goes to every bucket, so it applies to all users from its start
on, is taken in once, and stays in the state with each user's last action.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle, TimerValues

from clickflow.session import run_dir, ship_package
from clickflow.sources.tables import stream_table
from clickflow.streaming.jobs import KEY_BUCKETS, MATCH_SCHEMA, _finish
from clickflow.streaming.runner import use_rocksdb_state

RULE = "valid_from_ms bigint, action1 string, action2 string"


class LivePatterns(StatefulProcessor):
    """The rules so far, and the last action of each user of a bucket."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.rules = handle.getMapState("rules", "rule_id bigint", RULE)
        self.last = handle.getMapState("last", "user_id string", "action_seq bigint, action string")

    def handleInputRows(self, key, rows, timerValues: TimerValues) -> Iterator[pd.DataFrame]:
        batch = pd.concat(list(rows), ignore_index=True)
        is_rule = batch["rule_id"].notna()
        for rule in batch[is_rule].itertuples():
            self.rules.updateValue((int(rule.rule_id),), (int(rule.valid_from_ms), rule.action1, rule.action2))
        actions = batch.loc[~is_rule, ["user_id", "action_seq", "action", "ts_ms"]].astype({"action_seq": "int64", "ts_ms": "int64"})
        # A replayed copy of an action stands next to it.
        actions = actions.sort_values(["ts_ms", "action_seq"]).drop_duplicates("action_seq")
        if actions.empty:
            return
        before = {user: self.last.getValue((user,)) or (None, None) for user in actions["user_id"].unique().tolist()}
        seen = actions["user_id"].map({user: seq for user, (seq, _) in before.items()})
        actions = actions[actions["action_seq"] != seen]
        by_user = actions.groupby("user_id", sort=False)
        first = ~actions["user_id"].duplicated()
        for column, place in (("action_seq", 0), ("action", 1)):
            known = actions["user_id"].map({user: last[place] for user, last in before.items()})
            actions[f"prev_{column}"] = by_user[column].shift().astype(object).where(~first, known)
        for user, seq, action in actions.drop_duplicates("user_id", keep="last")[["user_id", "action_seq", "action"]].itertuples(index=False):
            self.last.updateValue((user,), (int(seq), action))

        rules = sorted((start, rule_id, one, two) for (rule_id,), (start, one, two) in self.rules.iterator())
        if not rules:
            return
        starts, ids, ones, twos = (np.array(x, dtype=object) for x in zip(*rules))
        # Of the rules that have started, the last one is in force.
        at = np.searchsorted(starts.astype(np.int64), actions["ts_ms"].to_numpy(), side="right") - 1
        same = (ones[at] == actions["prev_action"].to_numpy()) & (twos[at] == actions["action"].to_numpy())
        found = (at >= 0) & same & actions["prev_action"].notna().to_numpy()
        if found.any():
            some, at = actions[found], at[found]
            yield pd.DataFrame(
                {
                    "user_id": some["user_id"].to_numpy(),
                    "action_seq": some["action_seq"].to_numpy(),
                    "prev_action_seq": some["prev_action_seq"].astype("int64").to_numpy(),
                    "rule_id": ids[at].astype(np.int64),
                    "action1": ones[at],
                    "action2": twos[at],
                }
            )

    def close(self) -> None:
        pass


def run_live_rules(spark, source, rules_source, out, max_files=None, trigger_s=None, key_buckets=KEY_BUCKETS):
    """Append each match under ``out/table`` once, also across restarts.

    Actions arrive in order of ``ts_ms`` and ``action_seq``, and a rule before
    the first action that it governs.
    """
    use_rocksdb_state(spark)
    ship_package(spark)
    actions = stream_table(spark, source, "user_actions", max_files).select(
        F.pmod(F.xxhash64("user_id"), F.lit(key_buckets)).alias("bucket"), "user_id", "action_seq", "action", "ts_ms"
    )
    every_bucket = F.explode(F.sequence(F.lit(0), F.lit(key_buckets - 1)).cast("array<bigint>"))
    rules = stream_table(spark, rules_source, "behavior_rules", max_files).select(
        every_bucket.alias("bucket"), "rule_id", "valid_from_ms", "action1", "action2"
    )
    matches = (
        actions.unionByName(rules, allowMissingColumns=True)
        .groupBy("bucket")
        .transformWithStateInPandas(
            statefulProcessor=LivePatterns(), outputStructType=MATCH_SCHEMA, outputMode="Append", timeMode="None"
        )
    )
    return _finish(matches.writeStream.format("parquet").option("path", f"{out}/table"), out, trigger_s)


def live_rule_updates(spark: SparkSession, folder: str) -> DataFrame:
    """All matches of the rules in force, with actions and rules both read as streams."""
    out = run_dir(spark, "live_rule_updates")
    run_live_rules(spark, folder, folder, out)
    return spark.read.schema(MATCH_SCHEMA).parquet(f"{out}/table")
