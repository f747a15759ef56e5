"""Read the state that a stopped streaming job has left in its checkpoint."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickflow.llm.common import settled
from clickflow.operators import prefix
from clickflow.operators.running import arrival_order
from clickflow.session import run_dir
from clickflow.streaming.jobs import run_keyed_state_trace
from clickflow.streaming.runner import use_rocksdb_state


def saved_clicks(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Every click in the history that the per-user state job keeps, as one row.

    ``pos`` is the click's place in its user's history, by arrival. Reading changes
    nothing, so the job can go on from the same checkpoint.
    """
    use_rocksdb_state(spark)
    state = spark.read.format("statestore").option("stateVarName", "history").load(checkpoint)
    clicks = settled(state.select("key.user_name", "list_element.*"), "saved-clicks")
    return arrival_order(clicks, [prefix.running_count("pos")]).select("user_name", "pos", "seq", "url", "ts_ms")


def saved_click_history(spark: SparkSession, folder: str) -> DataFrame:
    """Run the per-user state job over all clicks and read its saved history back."""
    out = run_dir(spark, "saved_click_history")
    run_keyed_state_trace(spark, folder, out)
    return saved_clicks(spark, f"{out}/checkpoint")
