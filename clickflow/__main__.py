"""Command line: run one job over a folder of tables and print its rows under a label.

    python -m clickflow most_active_user /data/clicks --rows 20
    python -m clickflow batch_word_count /data/clicks --label words
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from clickflow.plans import (
    erasure,
    ingest,
    journeys,
    lateness,
    layout,
    orders,
    patterns,
    profiles,
    running,
    shaping,
    timers,
    windows,
    words,
)
from clickflow.operators.shape import show_labelled
from clickflow.streaming import baskets, event_windows, live_rules, rekey, saved_state
from clickflow.streaming import jobs as streaming

BATCH = (running, shaping, words, lateness, windows, ingest, patterns, timers, profiles, layout, journeys, orders, erasure)
MODULES = (*BATCH, streaming, baskets, event_windows, live_rules, rekey, saved_state)


def jobs() -> dict:
    """Every public ``(spark, folder)`` job of the batch and streaming modules."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "folder"]:
                found[name] = fn
    return found


def main() -> None:
    parser = argparse.ArgumentParser(prog="clickflow", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(jobs()))
    parser.add_argument("folder", help="folder holding <table>.parquet files")
    parser.add_argument("--rows", type=int, default=20)
    parser.add_argument("--label", default=None)
    args = parser.parse_args()
    spark = SparkSession.builder.appName(f"clickflow-{args.job}").getOrCreate()
    df = jobs()[args.job](spark, args.folder)
    show_labelled(df, args.label or args.job, args.rows)


if __name__ == "__main__":
    main()
