"""Streaming state: a busy user needs no more memory than any other, and writes cost no reads."""

from __future__ import annotations

import pandas as pd
import pytest
from clickflow.streaming.runner import use_rocksdb_state


class Kept:
    """One state variable, kept in memory."""

    def __init__(self) -> None:
        self.value, self.items, self.by_key = None, [], {}

    def get(self):
        return self.value

    def update(self, value) -> None:
        self.value = value

    def appendList(self, values) -> None:
        self.items.append(values)

    def getValue(self, key):
        return self.by_key.get(key)

    def updateValue(self, key, value) -> None:
        self.by_key[key] = value


class Handle:
    def getListState(self, *_) -> Kept:
        return Kept()

    getMapState = getValueState = getListState


def chunks(taken: list[int]):
    """Three chunks of clicks, the latest first; ``taken`` tells how many have been asked for."""
    for i in (3, 2, 1):
        taken.append(i)
        yield pd.DataFrame({"seq": [2 * i, 2 * i + 1], "recv_ms": [i, i], "url": [f"/{i}", None], "ts_ms": [10 * i, 10 * i + 1]})


def test_writing_state_does_not_read_the_old_value(spark):
    use_rocksdb_state(spark)
    assert spark.conf.get("spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows") == "false"
