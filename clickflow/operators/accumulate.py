"""Aggregate values of a key with an accumulator of one's own.

An accumulator takes in values, merges with others and gives a result. Each
task keeps one for every key that it meets and hands on its bounded state, so
a busy key crosses the network as one state for each task and not as rows.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from clickflow.operators.layout import side_by_side
from clickflow.session import ship_package

#: Values that wait in a task until they are taken in, key by key.
WAITING = 1_000_000


class Accumulator(ABC):
    """State is an array of doubles; ``columns`` names and types what the result holds."""

    columns: Mapping[str, str]

    @abstractmethod
    def add(self, values: np.ndarray) -> np.ndarray:
        """The state of some values."""

    @abstractmethod
    def merge(self, states: list[np.ndarray]) -> np.ndarray:
        """One state for all values of several."""

    @abstractmethod
    def result(self, state: np.ndarray) -> tuple:
        """What the state says about its values."""


class Mean(Accumulator):
    """Number of values and their mean."""

    columns = {"n": "bigint", "mean": "double"}

    def add(self, values: np.ndarray) -> np.ndarray:
        return np.array([len(values), math.fsum(values)])

    def merge(self, states: list[np.ndarray]) -> np.ndarray:
        return np.sum(states, axis=0)

    def result(self, state: np.ndarray) -> tuple:
        return int(state[0]), state[1] / state[0]


class Digest(Accumulator):
    """Quantiles by a t-digest: neighbouring values are kept as their mean and number, the more the nearer to the median.

    With the default ``size`` a state holds at most 2,001 means. An estimate is
    off by less than one percent of the values, and exact for up to 100 of them.
    """

    def __init__(self, quantiles: Mapping[str, float], count: str = "n", size: int = 2000) -> None:
        self.quantiles, self.size = dict(quantiles), size
        self.columns = {count: "bigint"} | dict.fromkeys(quantiles, "double")

    def _joined(self, means: np.ndarray, counts: np.ndarray) -> np.ndarray:
        order = np.argsort(means, kind="stable")
        means, counts = means[order], counts[order]
        middle = (np.cumsum(counts) - counts / 2) / counts.sum()
        cluster = np.floor(self.size * (np.arcsin(2 * middle - 1) / np.pi + 0.5))
        starts = np.flatnonzero(np.append(True, np.diff(cluster) > 0))
        total = np.add.reduceat(counts, starts)
        # Equal values keep their exact value as mean.
        low, high = np.minimum.reduceat(means, starts), np.maximum.reduceat(means, starts)
        return np.stack([np.clip(np.add.reduceat(means * counts, starts) / total, low, high), total]).ravel()

    def add(self, values: np.ndarray) -> np.ndarray:
        return self._joined(values.astype(np.float64), np.ones(len(values)))

    def merge(self, states: list[np.ndarray]) -> np.ndarray:
        if len(states) == 1:
            return states[0]
        return self._joined(*np.concatenate([state.reshape(2, -1) for state in states], axis=1))

    def result(self, state: np.ndarray) -> tuple:
        means, counts = state.reshape(2, -1)
        reached = np.cumsum(counts)
        ranks = [math.ceil(q * reached[-1]) for q in self.quantiles.values()]
        return int(reached[-1]), *(float(means[np.searchsorted(reached, rank)]) for rank in ranks)


def accumulated(rows: DataFrame, key: str, value: str, accumulator: Accumulator) -> DataFrame:
    """``key`` (text, not null) and the accumulator's result over its values; null values do not count."""
    ship_package(rows.sparkSession)

    def take_in(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, n = [], 0
        for batch in batches:
            waiting.append(batch)
            n += len(batch)
            if n >= WAITING:
                yield states_of(waiting)
                waiting, n = [], 0
        if n:
            yield states_of(waiting)

    def states_of(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(batches)
        coded = table.column("key").combine_chunks().dictionary_encode()
        coded = coded.combine_chunks() if isinstance(coded, pa.ChunkedArray) else coded
        codes, values = coded.indices.to_numpy(), table.column("value").to_numpy()
        order = np.argsort(codes, kind="stable")
        ends = np.cumsum(np.bincount(codes, minlength=len(coded.dictionary)))
        states = [accumulator.add(some).tobytes() for some in np.split(values[order], ends[:-1])]
        return pa.record_batch([coded.dictionary, pa.array(states, pa.binary())], names=["key", "state"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, states = None, []
        for batch in batches:
            done = []
            for name, state in zip(batch.column("key").to_pylist(), batch.column("state").to_pylist()):
                if name != current:
                    if states:
                        done.append((current, *accumulator.result(accumulator.merge(states))))
                    current, states = name, []
                states.append(np.frombuffer(state))
                if len(states) == 100:
                    states = [accumulator.merge(states)]
            yield results(done)
        if states:
            yield results([(current, *accumulator.result(accumulator.merge(states)))])

    kinds = {"bigint": pa.int64(), "double": pa.float64(), "string": pa.string()}
    columns = {key: "string"} | dict(accumulator.columns)

    def results(done: list[tuple]) -> pa.RecordBatch:
        values = zip(*done) if done else [()] * len(columns)
        return pa.record_batch([pa.array(v, kinds[kind]) for v, kind in zip(values, columns.values())], names=list(columns))

    named = rows.selectExpr(f"`{key}` AS key", f"`{value}` AS value").filter("value IS NOT NULL")
    states = named.mapInArrow(take_in, "key string, state binary")
    return side_by_side(states, ["key"]).mapInArrow(merge, ", ".join(f"`{name}` {kind}" for name, kind in columns.items()))
