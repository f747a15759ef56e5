"""Compare all documents through compact lists of hashes.

Documents are dealt into parts, ranges of ``doc_id`` with a few megabytes of
text each. A part asks about its hashes: it sends them, sorted and packed, to the
shards that own their ranges. A shard sees the lists of all parts and answers
with one bit per hash. Only these lists cross the network in between, a few
bytes per hash instead of a row, each distinct hash at most once per part. So
however often a passage is copied, a shard gets it once from each part.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.llm.common import settled, with_running_total

#: Bytes of text in one part. A task needs about 50 times as much memory.
PART_BYTES = 5_000_000
#: Bytes that a row counts besides its text, so that empty texts do not crowd one part.
ROW_BYTES = 100
ASKED = "shard int, part int, first binary, steps binary, width int"
ANSWERS = "part int, shard int, bits binary"

MIX_A, MIX_B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers."""
    x = (x ^ (x >> np.uint64(32))) * MIX_A
    return (x ^ (x >> np.uint64(29))) * MIX_B


def windows(values: np.ndarray, width: int) -> np.ndarray:
    """A hash of every ``width`` consecutive values, by joining hashes of half the width."""
    if len(values) < width:
        return values[:0]
    done, size = values, 1
    join = lambda left, right: mixed(left * MIX_B + right)
    while size * 2 <= width:
        done, size = join(done[: len(done) - size], done[size:]), size * 2
    if size < width:
        done = join(done[: len(values) - width + 1], done[width - size : len(values) - size + 1])
    return done


def _ranges(rows: DataFrame, firsts: list[float], name: str) -> DataFrame:
    """Add the number of the range that ``_id`` is in; ``firsts`` are the least ids of all ranges but the first."""
    if not firsts:
        return rows.withColumn(name, F.lit(0))
    splits = [float("-inf"), *sorted(set(firsts)), float("inf")]
    dealt = Bucketizer(splits=splits, inputCol="_id", outputCol=name).transform(rows)
    return dealt.withColumn(name, F.col(name).cast("int"))


def in_parts(docs: DataFrame, part_bytes: int = PART_BYTES, *others: str) -> tuple[DataFrame, int]:
    """``part``, ``doc_id``, ``text`` and ``others``, and the number of shards; parts ascend with ``doc_id``, null first.

    The ranges are cut by a running total of bytes, so a part has at most
    ``part_bytes`` before its last document, wherever the long texts are. Rows
    with the same id stay together.
    """
    # Ranges compare ids as doubles; neighbours that round to one double stay in one range.
    number = F.coalesce(F.col("doc_id").cast("double"), F.lit(-1e300))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + ROW_BYTES
    sizes = settled(docs.groupBy("doc_id").agg(F.sum(size).alias("size")).withColumn("_id", number), "document-sizes")
    shards = max(1, -(-(sizes.agg(F.sum("size")).first()[0] or 0) // part_bytes))
    firsts: list[float] = []
    if shards > 1:
        # Chunks with equal numbers of ids share the work of adding up.
        shares = [i / shards for i in range(1, shards)]
        chunks = _ranges(sizes, sizes.agg(F.percentile_approx("_id", shares, 100 * shards)).first()[0], "_chunk")
        totals = with_running_total(chunks, [], "_chunk", ["doc_id"], "size", "_before")
        cuts = totals.groupBy(F.floor(F.col("_before") / part_bytes).alias("part")).agg(F.min("_id").alias("least"))
        firsts = [row.least for row in cuts.filter("part > 0").collect()]
    keyed = docs.select("doc_id", "text", *others).withColumn("_id", number)
    return _ranges(keyed, firsts, "part").select("part", "doc_id", "text", *others), shards


def packed(part: int, keys: np.ndarray, shards: int) -> pa.Table:
    """The lists that a part sends: its sorted distinct ``keys``, cut by owner, as steps of the fewest bytes."""
    rows: list[tuple] = []
    span = 2**64 // shards + 1
    cuts = np.searchsorted(keys, np.array([i * span for i in range(1, shards)], np.uint64))
    for shard, some in enumerate(np.split(keys, cuts)):
        if len(some):
            steps = np.diff(some)
            width = max(1, (int(steps.max(initial=0)).bit_length() + 7) // 8)
            raw = steps.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :width]
            rows.append((shard, part, some[:1].tobytes(), raw.tobytes(), width))
    kinds = (pa.int32(), pa.int32(), pa.binary(), pa.binary(), pa.int32())
    names = ("shard", "part", "first", "steps", "width")
    columns = list(zip(*rows)) or [()] * 5
    return pa.table([pa.array(c, k) for c, k in zip(columns, kinds)], names=list(names))


def unpacked(first: bytes, steps: bytes, width: int) -> np.ndarray:
    """The keys of one list."""
    raw = np.frombuffer(steps, np.uint8).reshape(-1, width)
    wide = np.zeros((len(raw) + 1, 8), np.uint8)
    wide[1:, :width] = raw
    keys = wide.view("<u8").ravel()
    keys[0] = np.frombuffer(first, np.uint64)[0]
    return np.cumsum(keys, dtype=np.uint64)


def distinct(keys: np.ndarray) -> np.ndarray:
    """The distinct keys in order."""
    keys = np.sort(keys)
    return keys[np.append(True, keys[1:] != keys[:-1])] if len(keys) else keys


def among(keys: np.ndarray, sorted_keys: np.ndarray) -> np.ndarray:
    """Which ``keys`` are in ``sorted_keys``."""
    if not len(sorted_keys):
        return np.zeros(len(keys), bool)
    return sorted_keys[np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)] == keys


def in_other_parts(runs: list[np.ndarray]) -> Iterator[np.ndarray]:
    """For each part's keys, whether any other part has them."""
    every = np.sort(np.concatenate(runs))
    repeated = every[1:][every[1:] == every[:-1]]
    return (among(keys, repeated) for keys in runs)


def answered(asked: DataFrame, answer: Callable[[list[np.ndarray]], Iterator[np.ndarray]]) -> DataFrame:
    """Let each shard answer; ``answer`` gets the lists of all parts in order and gives flags for each."""

    def reply(table: pa.Table) -> pa.Table:
        table = table.sort_by("part")
        lists = zip(*(table.column(c).to_pylist() for c in ("first", "steps", "width")))
        flags = answer([unpacked(*x) for x in lists])
        bits = pa.array([np.packbits(f).tobytes() for f in flags], pa.binary())
        return pa.table([table.column("part"), table.column("shard"), bits], names=["part", "shard", "bits"])

    return asked.groupBy("shard").applyInArrow(reply, ANSWERS)


def flags(keys: np.ndarray, answers: pa.Table, shards: int) -> np.ndarray:
    """The answers to a part's sorted distinct ``keys``, in their order."""
    span = 2**64 // shards + 1
    cuts = np.searchsorted(keys, np.array([i * span for i in range(1, shards)], np.uint64))
    bits = dict(zip(answers.column("shard").to_pylist(), answers.column("bits").to_pylist()))
    found = [
        np.unpackbits(np.frombuffer(bits[shard], np.uint8), count=len(some)).astype(bool)
        for shard, some in enumerate(np.split(keys, cuts))
        if len(some)
    ]
    return np.concatenate(found) if found else np.zeros(0, bool)


def by_id(table: pa.Table) -> pa.Table:
    """The rows of a part in order of ``doc_id``, null first, as the parts are."""
    return table.take(pc.sort_indices(table.column("doc_id"), null_placement="at_start"))


def text_bytes(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The documents of a part in order of id: ids, all text as UTF-8 bytes, and where each text starts, and the end."""
    table = by_id(table) if table.num_rows > 1 else table
    ids = table.column("doc_id").cast(pa.int64()).fill_null(np.iinfo(np.int64).min).to_numpy()
    texts = table.column("text").cast(pa.large_binary()).fill_null(b"").combine_chunks()
    texts = pa.concat_arrays(texts.chunks) if isinstance(texts, pa.ChunkedArray) else texts
    starts = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[starts[0] : starts[-1]]
    return ids, data, starts - starts[0]


def covered(starts: np.ndarray, width: int, size: int) -> np.ndarray:
    """Which of ``size`` places are covered by runs of ``width`` from each of ``starts``."""
    change = np.zeros(size + 1, np.int32)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + width, -1)
    return np.cumsum(change[:-1]) > 0
