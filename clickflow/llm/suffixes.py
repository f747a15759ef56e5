"""Remove byte strings that an earlier document already has, with a logarithmic family of suffix arrays.

A suffix is known by its first bytes, the length of the shortest match that
counts; an array holds the sorted hashes of these strings. Documents arrive in
batches, in order of id. The array of a new batch is merge-scanned against the
existing levels, which flags the suffixes that match, and becomes a level
itself. Levels of about equal size are merged, so ``n`` batches leave about
``log n`` levels and every suffix is merged about ``log n`` times.

Not every suffix needs to travel. First, of each stretch of text, only the
substring with the smallest hash is looked up (an anchor, which each match
contains): text without a repeated anchor has no match. Of the rest, whole
stretches between anchors are compared. The suffixes of the stretches that are
new are indexed one by one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.llm.common import table
from clickflow.llm.parts import (
    ASKED, PART_BYTES, among, answered, by_id, covered, distinct, flags, in_other_parts, in_parts, mixed, packed, text_bytes,
)
from clickflow.session import ship_package

#: Bytes of the shortest match, and of an anchor within it.
MATCH_BYTES = 50
ANCHOR_BYTES = 32
#: Places whose hashes are made at once.
BLOCK = 32_768
#: Random numbers for the 256 bytes, and odd factors by which a hash is multiplied before another is added.
LETTERS, STEPS = mixed(np.arange(1, 257, dtype=np.uint64)), mixed(np.arange(1_001, 1_257, dtype=np.uint64)) | np.uint64(1)


class SuffixIndex:
    """Sorted arrays of suffix hashes whose sizes grow geometrically."""

    def __init__(self) -> None:
        self.levels: list[np.ndarray] = []

    def add(self, batch: np.ndarray) -> np.ndarray:
        """Flag the suffixes of a sorted batch that earlier batches hold, and index the others."""
        known = np.zeros(len(batch), bool)
        for level in self.levels:
            known |= among(batch, level)
        new = batch[~known]
        while self.levels and len(self.levels[-1]) <= 2 * len(new):
            new = np.sort(np.concatenate([self.levels.pop(), new]), kind="stable")
        if len(new):
            self.levels.append(new)
        return known


def in_earlier_parts(runs: list[np.ndarray]) -> Iterator[np.ndarray]:
    """For each part's keys, whether a part before it has them."""
    index = SuffixIndex()
    return (index.add(keys) for keys in runs)


def scan(data: np.ndarray, width: int, anchor: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash of the ``width`` bytes from each place on, and one of the anchor among them.

    The anchor is the substring of ``anchor`` bytes with the smallest hash; the
    low six bits of its hash tell where it is. The text is read in blocks that
    stay in the processor's cache.
    """
    places, reach = max(len(data) - width + 1, 0), width - anchor + 1
    whole, best = np.empty(places, np.uint64), np.empty(places, np.uint64)
    for start in range(0, places, BLOCK):
        end = min(start + BLOCK, places)
        grams, size = LETTERS[data[start : end + width - 1]], 1
        while size < anchor:
            # The two halves overlap where the anchor is not a power of two.
            step = min(size, anchor - size)
            grams = grams[:-step] * STEPS[step] + grams[step:]
            size += step
        n = end - start
        whole[start:end] = mixed(grams[:n] * STEPS[0] + grams[reach - 1 : reach - 1 + n])
        least = mixed(grams) & ~np.uint64(63)
        least |= np.arange(start, start + len(least), dtype=np.uint64) & np.uint64(63)
        size = 1
        while size < reach:
            step = min(size, reach - size)
            least = np.minimum(least[:-step], least[step:])
            size += step
        best[start:end] = least
    return whole, best


class _Part:
    """The suffixes of one part, and what is known about them after each round."""

    def __init__(self, table: pa.Table, width: int, anchor: int) -> None:
        self.ids, self.data, self.starts = text_bytes(table)
        self.width = width
        #: Hashes of the suffixes' first bytes, by place.
        self.suffixes, best = scan(self.data, width, anchor)
        # A suffix counts if its first bytes end within its text.
        change = np.zeros(len(self.data) + 2, np.int8)
        sizes = np.diff(self.starts)
        some = sizes >= width
        change[self.starts[:-1][some]] += 1
        change[self.starts[1:][some] - width + 1] -= 1
        inside = np.cumsum(change[: len(best) + 1], dtype=np.int8).astype(bool)[: len(best)]
        # Consecutive suffixes with one anchor are a stretch: its first suffix, and their number.
        new = np.ones(len(best) + 1, bool)
        np.not_equal(best[1:], best[:-1], out=new[1:-1])
        new[1:-1] |= inside[1:] != inside[:-1]
        bounds = np.flatnonzero(new)
        counts = inside[bounds[:-1]] if len(best) else np.zeros(0, bool)
        self.head, self.length = bounds[:-1][counts], np.diff(bounds)[counts]
        # Anchors have small hashes; mixed again, they spread evenly over the shards.
        self.anchors = mixed(best[self.head] & ~np.uint64(63)) & ~np.uint64(0xFFFF)
        self.owner = self._documents(self.head)

    def _documents(self, places: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.starts, places, side="right") - 1

    def shared_here(self, keys: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct keys, the place of each key among them, and its smallest document."""
        every, first, place = np.unique(keys, return_index=True, return_inverse=True)
        return every, place, self.ids[owner[first]] if len(first) else first

    def anchor_keys(self) -> np.ndarray:
        return distinct(self.anchors)

    def stretches(self, repeated: np.ndarray) -> np.ndarray:
        """Keep the stretches whose anchor another document has, and give a hash of each."""
        keys, place, least = self.shared_here(self.anchors, self.owner)
        most = np.full(len(keys), np.iinfo(np.int64).min)
        np.maximum.at(most, place, self.ids[self.owner])
        kept = (repeated | (most > least))[place]
        self.head, self.length, self.owner = self.head[kept], self.length[kept], self.owner[kept]
        # The first and the last suffix of a stretch overlap, so together they hold all its bytes.
        last = self.suffixes[self.head + self.length - 1]
        self.whole = mixed(self.suffixes[self.head] + mixed(last + self.length.astype(np.uint64)))
        return distinct(self.whole)

    def rest(self, earlier: np.ndarray) -> np.ndarray:
        """Set aside the stretches that an earlier document has whole; give the distinct suffixes of the others."""
        _, place, least = self.shared_here(self.whole, self.owner)
        known = earlier[place] | (self.ids[self.owner] > least[place])
        self.repeated = _ranges(self.head[known], self.length[known])
        self.open = _ranges(self.head[~known], self.length[~known])
        self.open_owner = np.repeat(self.owner[~known], self.length[~known])
        return distinct(self.suffixes[self.open])

    def matches(self, earlier: np.ndarray) -> np.ndarray:
        """First bytes of all suffixes that an earlier document has."""
        _, place, least = self.shared_here(self.suffixes[self.open], self.open_owner)
        known = earlier[place] | (self.ids[self.open_owner] > least[place])
        return np.concatenate([self.repeated, self.open[known]])


def _ranges(first: np.ndarray, length: np.ndarray) -> np.ndarray:
    """All places from each of ``first`` on, ``length`` of them."""
    before = np.cumsum(length) - length
    return np.arange(length.sum()) - np.repeat(before - first, length)


def without_repeats(
    docs: DataFrame, width: int = MATCH_BYTES, anchor: int = ANCHOR_BYTES, part_bytes: int = PART_BYTES
) -> DataFrame:
    """Remove each byte under a string of ``width`` bytes that also starts in a document with a smaller id.

    Texts are UTF-8 bytes, null is empty, and matches stay within a document.
    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs),
    ``kept`` (the bytes left, as binary, since a match may cut a character) and
    ``kept_sha256``. Rows with the same id do not remove each other's text; a
    null id counts as the smallest. All texts are compared as they came.
    """
    ship_package(docs.sparkSession)
    parts, shards = in_parts(docs, part_bytes)

    def upto(table: pa.Table, answers: pa.Table | None, rounds: int) -> tuple[_Part, np.ndarray]:
        """Repeat the first rounds of a part with the answers that they got."""
        part = _Part(table, width, anchor)
        keys = part.anchor_keys()
        for number, step in zip(range(rounds), (part.stretches, part.rest, part.matches)):
            replies = answers.filter(pa.compute.equal(answers.column("round"), number))
            keys = step(flags(keys, replies, shards))
        return part, keys

    def ask(key: tuple, table: pa.Table) -> pa.Table:
        return packed(key[0].as_py(), upto(table, None, 0)[1], shards)

    def ask_again(rounds: int):
        def asked(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
            return packed(key[0].as_py(), upto(table, answers, rounds)[1], shards)

        return asked

    def remove(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        part, at = upto(table, answers, 3)
        gone = covered(at, width, len(part.data))
        rows = []
        for start, end in zip(part.starts[:-1].tolist(), part.starts[1:].tolist()):
            some, text = gone[start:end], part.data[start:end]
            left = (text[~some] if some.any() else text).tobytes()
            spans = int(some[:1].sum()) + int((some[1:] & ~some[:-1]).sum())
            rows.append((end - start, int(some.sum()), spans, left, hashlib.sha256(left).hexdigest()))
        columns = list(zip(*rows)) or [()] * 5
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.string())
        return pa.table(
            [by_id(table).column("doc_id"), *(pa.array(c, k) for c, k in zip(columns, kinds))],
            names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"],
        )

    grouped = parts.groupBy("part")
    replies = answered(grouped.applyInArrow(ask, ASKED), in_other_parts).withColumn("round", F.lit(0))
    for rounds in (1, 2):
        asked = grouped.cogroup(replies.groupBy("part")).applyInArrow(ask_again(rounds), ASKED)
        replies = replies.unionByName(answered(asked, in_earlier_parts).withColumn("round", F.lit(rounds)))
    return grouped.cogroup(replies.groupBy("part")).applyInArrow(
        remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary, kept_sha256 string"
    )


def deduplicated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the strings of 50 bytes that earlier documents have."""
    return without_repeats(table(spark, folder, "documents")).drop("kept")
