"""Follow each key through the states of a finite machine.

A fold whose result depends on the order of the rows cannot be added up like a
count, but it can be composed: what a stretch of events does to a key is a map
from the state before it to the state after it, and the maps of neighbouring
stretches combine into one. So the rows of a busy key are cut into arrival
buckets (see :mod:`clickflow.operators.prefix`), each bucket is reduced to its
map, the maps are applied one after the other, and every bucket is then
followed by itself from the state that it starts in.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.operators.layout import side_by_side
from clickflow.operators.prefix import BUCKET, with_arrival_bucket
from clickflow.session import ship_package

ENTERING = "_entering"


@dataclass(frozen=True)
class Machine:
    """``moves`` tells for each event which state it leads to, by the state before it.

    An event that has moves, but none from the current state, does not fit and
    changes nothing. All other events, null included, fit and change nothing.
    """

    start: str
    moves: Mapping[str, Mapping[str, str]]

    @cached_property
    def states(self) -> list[str]:
        named = (state for moves in self.moves.values() for pair in moves.items() for state in pair)
        return list(dict.fromkeys([self.start, *named]))

    @cached_property
    def steps(self) -> dict[str, tuple[int, ...]]:
        """For each event, the number of the state after it by the number of the state before."""
        at = {state: i for i, state in enumerate(self.states)}
        return {e: tuple(at[moves.get(s, s)] for s in self.states) for e, moves in self.moves.items()}

    @cached_property
    def fitting(self) -> dict[str, tuple[bool, ...]]:
        return {e: tuple(s in moves for s in self.states) for e, moves in self.moves.items()}


def _values(batch: pa.RecordBatch, *names: str) -> Iterator[tuple]:
    return zip(*(batch.column(name).to_pylist() for name in names))


def _maps(rows: DataFrame, machine: Machine, key: str, event: str, order: Sequence[str]) -> DataFrame:
    """What all events of a key in a bucket do together: the state after them by the state before."""
    kind = rows.schema[key].dataType.simpleString()

    def compose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unchanged = tuple(range(len(machine.states)))
        current, done = None, unchanged
        # There are few maps, so each combination of a map and an event is worked out once.
        combined: dict[tuple, tuple[int, ...]] = {}
        for batch in batches:
            found = []
            for *at, what in _values(batch, key, BUCKET, event):
                if at != current:
                    if current is not None:
                        found.append((*current, done))
                    current, done = at, unchanged
                if what in machine.steps:
                    after = combined.get((done, what))
                    if after is None:
                        step = machine.steps[what]
                        after = combined[done, what] = tuple(step[state] for state in done)
                    done = after
            yield listed(found)
        if current is not None:
            yield listed([(*current, done)])

    def listed(found: list[tuple]) -> pa.RecordBatch:
        keys, buckets, maps = zip(*found) if found else ((), (), ())
        arrays = [pa.array(keys, key_type), pa.array(buckets, pa.int64()), pa.array(maps, pa.list_(pa.int32()))]
        return pa.record_batch(arrays, names=[key, BUCKET, "map"])

    key_type = pa.string() if kind == "string" else pa.int64()
    needed = rows.select(key, BUCKET, event, *order)
    return side_by_side(needed, [key, BUCKET], order).mapInArrow(compose, f"`{key}` {kind}, {BUCKET} bigint, map array<int>")


def _entering(maps: DataFrame, machine: Machine, key: str) -> DataFrame:
    """The state in which each key enters each of its buckets; a busy key has one row for each bucket."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = object(), 0
        for batch in batches:
            states = []
            for who, step in _values(batch, key, "map"):
                if who != current:
                    current, state = who, 0
                states.append(state)
                state = step[state]
            yield pa.record_batch(
                [batch.column(key), batch.column(BUCKET), pa.array(states, pa.int32())], names=[key, BUCKET, ENTERING]
            )

    kind = maps.schema[key].dataType.simpleString()
    return side_by_side(maps, [key], [BUCKET]).mapInArrow(apply, f"`{key}` {kind}, {BUCKET} bigint, {ENTERING} int")


def followed(rows: DataFrame, machine: Machine, key: str, event: str, order: Sequence[str]) -> DataFrame:
    """Add ``stage``, the key's state after each row, and ``fits``, whether the row's event fits the state before it.

    ``key`` is text or a long; rows of a key are taken by ``order``, which must not have ties.
    """
    ship_package(rows.sparkSession)
    bucketed = with_arrival_bucket(rows, order[0])
    entering = _entering(_maps(bucketed, machine, key, event, order), machine, key)
    # The state that a bucket starts in comes as a row before all others of the bucket.
    marked = bucketed.unionByName(entering, allowMissingColumns=True)

    columns = rows.columns

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state, every = 0, (True,) * len(machine.states)
        for batch in batches:
            stages, fits, real = [], [], []
            for first, what in _values(batch, ENTERING, event):
                real.append(first is None)
                if first is not None:
                    state = first
                    continue
                fits.append(machine.fitting.get(what, every)[state])
                if what in machine.steps:
                    state = machine.steps[what][state]
                stages.append(machine.states[state])
            kept = batch.filter(pa.array(real, pa.bool_())).select(columns)
            yield pa.record_batch(
                [*kept.columns, pa.array(stages, pa.string()), pa.array(fits, pa.bool_())],
                names=[*columns, "stage", "fits"],
            )

    schema = ", ".join(f"`{field.name}` {field.dataType.simpleString()}" for field in rows.schema)
    sorted_rows = side_by_side(marked, [key, BUCKET], [F.desc_nulls_last(ENTERING), *order])
    return sorted_rows.mapInArrow(follow, f"{schema}, stage string, fits boolean")
