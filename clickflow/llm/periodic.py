"""Find passages that repeat themselves at a fixed distance, and keep one round of each.

A run is a stretch of words with period ``q``: words that are ``q`` apart are
identical, and no neighbouring word could join. Generated text that got stuck,
and tables that list one line over and over, hold such runs.

Runs are located at doubling scales. At scale ``B`` a text is cut into blocks
of ``B`` words, and each block is compared with all places ``B`` to ``2B`` words
further on at once: the sum of squared differences between the block's word
numbers and those at each place is a convolution, computed by a number-theoretic
transform in exact integers. Where the sum is zero, the block occurs again, and
its distance is a candidate for a period. Comparing words around it gives the run.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.llm.vocabularies import in_shares
from clickflow.session import ship_package

#: A run has at least so many words, and so many times its period.
LEAST_WORDS, LEAST_ROUNDS = 24, 3
#: Words of the smallest blocks. A run of 24 words and period 8 or less holds such a block and its next occurrence.
SMALLEST_BLOCK = 8
#: A prime with roots of unity for transforms of up to 2^27 numbers, and a generator of its residues.
PRIME, GENERATOR = 15 * 2**27 + 1, 31
#: Bytes of text searched at once, and numbers transformed at once.
SHARE_BYTES, TRANSFORMED = 4_000_000, 1 << 20
FOUND = "doc_id long, runs array<struct<start: long, length: long, period: long>>, kept string"


def _reduced(x: np.ndarray) -> np.ndarray:
    """``x`` modulo the prime."""
    return x - x // np.uint64(PRIME) * np.uint64(PRIME)


@lru_cache(maxsize=64)
def _roots(size: int, inverse: bool) -> np.ndarray:
    """The first half of the powers of a ``size``-th root of unity."""
    root = pow(GENERATOR, (PRIME - 1) // size, PRIME)
    root = pow(root, -1, PRIME) if inverse else root
    powers = np.ones(1, np.uint64)
    while len(powers) < size // 2:
        powers = np.concatenate([powers, _reduced(powers * np.uint64(pow(root, len(powers), PRIME)))])
    return powers


def transform(rows: np.ndarray, inverse: bool = False) -> np.ndarray:
    """The number-theoretic transform of each row; the inverse is not divided by the rows' length."""
    count, size = rows.shape
    # Each step halves the distance of the numbers that it combines and writes them in order.
    x, groups = rows.reshape(count, size, 1), 1
    while groups < size:
        low, high = x[:, : x.shape[1] // 2], x[:, x.shape[1] // 2 :]
        turned = _reduced((low + np.uint64(PRIME) - high) * _roots(size // groups, inverse)[None, :, None])
        x = np.stack([_reduced(low + high), turned], axis=2).reshape(count, -1, 2 * groups)
        groups *= 2
    return x.reshape(count, size)


def zero_differences(blocks: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Where each block occurs in its window, which is twice as long: a flag for each place from 0 to the block's length.

    The sums of squared differences are taken modulo the prime. No occurrence is
    missed; in rare cases another place is flagged as well.
    """
    size, length = windows.shape[1], blocks.shape[1]
    turned = np.zeros_like(windows)
    turned[:, 0], turned[:, size - length + 1 :] = blocks[:, 0], blocks[:, :0:-1]
    products = transform(_reduced(transform(turned) * transform(windows)), inverse=True)[:, : length + 1]
    products = _reduced(products * np.uint64(pow(size, -1, PRIME)))
    squares = np.cumsum(_reduced(windows * windows), axis=1)
    squares = np.concatenate([np.zeros((len(windows), 1), np.uint64), squares], axis=1)
    sums = squares[:, length:] - squares[:, : length + 1] + _reduced(blocks * blocks).sum(axis=1)[:, None]
    return _reduced(sums) == _reduced(2 * products)


def _next_occurrence(words: np.ndarray) -> np.ndarray:
    """How many places further on each word occurs again."""
    order = np.argsort(words, kind="stable")
    ahead = np.full(len(words), len(words) + 1)
    same = words[order[1:]] == words[order[:-1]]
    ahead[order[:-1][same]] = np.diff(order)[same]
    return ahead


def _equal(words: np.ndarray, at: np.ndarray, distance: np.ndarray, step: int, most: int) -> np.ndarray:
    """How many words from ``at`` on, in direction ``step``, equal those ``distance`` further on; at most ``most``."""
    reached, open_, width = np.zeros(len(at), np.int64), np.arange(len(at)), 8
    while len(open_):
        going = []
        for some in np.array_split(open_, max(1, len(open_) * width // TRANSFORMED)):
            places = (at[some] + step * reached[some])[:, None] + step * np.arange(width)
            others = np.minimum(places + distance[some, None], len(words) - 1)
            unequal = words[np.maximum(places, 0)] != words[others]
            met = unequal.any(axis=1)
            reached[some] += np.where(met, unequal.argmax(axis=1), width)
            going.append(some[~met & (reached[some] < most)])
        open_, width = np.concatenate(going), 2 * width
    return np.minimum(reached, most)


def _occurrences(words: np.ndarray, size: int, blocks: np.ndarray, ahead: int) -> tuple[np.ndarray, np.ndarray]:
    """Blocks that occur again, and the distances, from ``ahead`` to ``ahead + size - 1``, at which they do."""
    found = [(blocks[:0], blocks[:0])]
    for some in np.array_split(blocks, max(1, len(blocks) * 2 * size // TRANSFORMED)) if len(blocks) else ():
        block, window = some[:, None] + np.arange(size), some[:, None] + ahead + np.arange(2 * size)
        row, place = np.nonzero(zero_differences(words[block], words[window])[:, :size])
        found.append((some[row], place + ahead))
    at, distance = map(np.concatenate, zip(*found))
    true = (distance > 0) & (_equal(words, at, distance, 1, size) == size)
    return at[true], distance[true]


def runs(words: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and smallest period of every run, by start and period.

    ``words`` has the numbers of the words of some texts; before and after each
    text stands a number that occurs once. ``longest`` is the length of the
    longest text.
    """
    every = np.empty((0, 3), np.int64)
    size, repeats = SMALLEST_BLOCK, _next_occurrence(words)
    #: How far the runs found so far reach that start at a place or before it.
    reach = np.zeros(len(words), np.int64)
    while LEAST_ROUNDS * (size if size > SMALLEST_BLOCK else 1) <= longest:
        blocks = np.arange(0, len(words) - size + 1, size)
        # A block can only occur again nearby if all of its words do; inside a known run it tells nothing new.
        worth = repeats[: len(blocks) * size].reshape(-1, size).max(axis=1) < 2 * size
        blocks = blocks[worth & (reach[blocks] < blocks + 3 * size)]
        padded = np.concatenate([words, np.full(3 * size, words.max(initial=0) + 1)]).astype(np.uint64)
        found = [_occurrences(padded, size, blocks, size)]
        if size == SMALLEST_BLOCK:
            found.append(_occurrences(padded, size, blocks, 0))
        at, distance = map(np.concatenate, zip(*found))
        new = reach[at] < at + distance + size
        at, distance = at[new], distance[new]

        # Neighbouring blocks with one distance are one stretch. It ends within the blocks next to it, unless
        # these lie in a known run with a shorter period, which the stretch is then part of.
        order = np.lexsort((at, distance))
        at, distance = at[order], distance[order]
        follows = (np.diff(at) == size) & (np.diff(distance) == 0)
        head, tail = np.append(True, ~follows)[: len(at)], np.append(~follows, True)[: len(at)]
        first, last, distance = at[head], at[tail] + size, distance[head]
        before, after = _equal(padded, first - 1, distance, -1, size), _equal(padded, last, distance, 1, size)
        start, end = first - before, last + after + distance
        whole = (before < size) & (after < size)
        whole &= end - start >= np.maximum(LEAST_WORDS, LEAST_ROUNDS * distance)
        some = np.stack([start, end, distance], axis=1)[whole]
        # The multiples of a period give the same run again.
        some = some[np.lexsort((some[:, 2], some[:, 1], some[:, 0]))]
        other = np.append(True, (np.diff(some[:, :2], axis=0) != 0).any(axis=1))[: len(some)]
        every = np.concatenate([every, some[other]])
        np.maximum.at(reach, some[:, 0], some[:, 1])
        reach, size = np.maximum.accumulate(reach), 2 * size
    return tuple(every[np.lexsort((every[:, 2], every[:, 0]))].T)


def _collapse(rows: pa.RecordBatch) -> pa.RecordBatch:
    texts = [(text or "").encode().split() for text in rows.column("text").to_pylist()]
    numbers: dict[bytes, int] = {}
    listed = [[numbers.setdefault(word, len(numbers)) for word in text] for text in texts]
    # One number that occurs nowhere else stands before each text, and one at the end.
    parts = [[part for i, text in enumerate(listed) for part in ([len(numbers) + i], text)], [[len(numbers) + len(texts)]]]
    words = np.concatenate([np.array(part, np.int64) for some in parts for part in some])
    bounds = np.cumsum([1, *(len(text) + 1 for text in texts)])
    start, end, period = runs(words, max(map(len, texts), default=0))

    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, start + period, 1)
    np.add.at(change, end, -1)
    gone = np.cumsum(change) > 0
    owner = np.searchsorted(start, bounds)
    kept = []
    for i, text in enumerate(texts):
        if owner[i] < owner[i + 1]:
            text = [word for word, out in zip(text, gone[bounds[i] : bounds[i + 1] - 1].tolist()) if not out]
        kept.append(b" ".join(text).decode())
    base = np.repeat(bounds[:-1], np.diff(owner))
    fields = [pa.array(x) for x in (start - base, end - start, period)]
    entries = pa.StructArray.from_arrays(fields, ["start", "length", "period"])
    listed_runs = pa.ListArray.from_arrays(pa.array(owner.astype(np.int32)), entries)
    columns = [rows.column("doc_id").cast(pa.int64()), listed_runs, pa.array(kept, pa.string())]
    return pa.record_batch(columns, names=["doc_id", "runs", "kept"])


def collapsed(docs: DataFrame) -> DataFrame:
    """``doc_id``, the ``runs`` of each text by start and period, and the text ``kept`` without their repetitions.

    Words are separated by ASCII white space and numbered from 0. Of each run the
    first period stays; a word that any run repeats goes. The words left are
    joined by one space. A null text has no words; rows may repeat and ids may
    be null, since each row is searched by itself. Other columns are not read.
    """
    ship_package(docs.sparkSession)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_collapse, in_shares(batches, "text", SHARE_BYTES))

    return docs.select("doc_id", "text").mapInArrow(search, FOUND)


def run_digests(found: DataFrame) -> DataFrame:
    """One row for each text: its number of runs, the one with the most rounds, and digests of all runs and the text kept."""
    lines = F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period))
    # Runs come in order, so the first of equals stays. Fractions are compared without division.
    more = lambda best, r: r.length * best.period > best.length * r.period
    top = F.aggregate(
        F.slice("runs", 2, F.greatest(F.size("runs"), F.lit(1))),
        F.try_element_at("runs", F.lit(1)),
        lambda best, r: F.when(more(best, r), r).otherwise(best),
    )
    return found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), top.alias("top"), lines.alias("lines"), "kept").select(
        "doc_id",
        "n_runs",
        "top.*",
        F.expr("top.length * 1000 div top.period").alias("exponent_milli"),
        F.sha2(F.concat(F.array_join("lines", "\n"), F.when(F.col("n_runs") > 0, "\n").otherwise("")), 256).alias("runs_sha256"),
        F.sha2("kept", 256).alias("collapsed_sha256"),
    )
