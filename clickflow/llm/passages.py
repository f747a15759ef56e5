"""Remove passages of words that an earlier document already has.

Every window of consecutive words has a hash. Windows that documents share are
found through the lists of :mod:`clickflow.llm.parts`, and the words under the
repeated windows of a document go. Windows count as equal if their 64-bit
hashes are.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickflow.llm.common import table
from clickflow.llm.parts import (
    ASKED, PART_BYTES, answered, by_id, covered, distinct, flags, in_parts, mixed, packed, text_bytes, windows,
)
from clickflow.llm.suffixes import in_earlier_parts
from clickflow.session import ship_package

#: Words in one window.
EDGE_WORDS = 13


def word_bounds(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte, end, and document of every word; texts end words too."""
    gap = (data == 32) | ((data >= 9) & (data <= 13))
    letter = np.concatenate([[False], ~gap, [False]])
    first = letter[1:-1] & ~letter[:-2]
    last = letter[1:-1] & ~letter[2:]
    inner = starts[1:-1][(starts[1:-1] < len(data))]
    first[inner] = ~gap[inner]
    before = inner[inner > 0] - 1
    last[before] = ~gap[before]
    begin, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    return begin, end, np.searchsorted(starts, begin, side="right") - 1


def word_hashes(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of every word, from its bytes eight at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eights = np.lib.stride_tricks.sliding_window_view(padded, 8)
    hashes = mixed((end - begin).astype(np.uint64) + np.uint64(1))
    at, rest = begin.copy(), np.arange(len(begin))
    while len(rest):
        left = np.minimum(end[rest] - at[rest], 8)
        chunk = eights[at[rest]].copy().view("<u8").ravel()
        chunk &= np.uint64(0xFFFFFFFFFFFFFFFF) >> ((8 - left) * 8).astype(np.uint64)
        hashes[rest] = mixed(hashes[rest] + mixed(chunk + np.uint64(7)))
        at[rest] += 8
        rest = rest[at[rest] < end[rest]]
    return hashes


def _edges(table: pa.Table, width: int):
    ids, data, starts = text_bytes(table)
    begin, end, doc = word_bounds(data, starts)
    hashes = windows(word_hashes(data, begin, end), width)
    whole = doc[: len(hashes)] == doc[len(doc) - len(hashes) :]
    return ids, data, begin, end, doc, np.flatnonzero(whole), hashes[whole]


def without_repeats(docs: DataFrame, width: int = EDGE_WORDS, part_bytes: int = PART_BYTES) -> DataFrame:
    """Remove each word under a window of ``width`` words that also starts in a document with a smaller id.

    Returns ``doc_id``, ``n_words``, ``n_removed``, ``kept`` (the text itself if
    no word was removed, else the words left, joined by spaces) and
    ``kept_sha256`` of the words left, joined by spaces. Null texts have no
    words. Rows with the same id do not remove each other's words; a null id
    counts as the smallest. All texts are compared as they came. Other columns
    come back in the struct ``others``.
    """
    ship_package(docs.sparkSession)
    others = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c not in ("doc_id", "text")), F.lit(0).alias("_"))
    docs = docs.select("doc_id", "text", others.alias("others"))
    parts, shards = in_parts(docs, part_bytes, "others")
    result = T.StructType.fromDDL("doc_id long, n_words long, n_removed long, kept string, kept_sha256 string")

    def ask(key: tuple, table: pa.Table) -> pa.Table:
        return packed(key[0].as_py(), distinct(_edges(table, width)[-1]), shards)

    def remove(key: tuple, table: pa.Table, answers: pa.Table) -> pa.Table:
        ids, data, begin, end, doc, at, hashes = _edges(table, width)
        keys, first, place = np.unique(hashes, return_index=True, return_inverse=True)
        # Windows are in order of id, so a key's first place has its smallest document in this part.
        repeated = flags(keys, answers, shards)[place] | (ids[doc[at]] > ids[doc[at[first]]][place])
        gone = covered(at[repeated], width, len(begin))
        bounds = np.searchsorted(doc, np.arange(len(ids) + 1))
        raw, texts = data.tobytes(), by_id(table).column("text").to_pylist()
        rows = []
        for i, text in enumerate(texts):
            some = slice(bounds[i], bounds[i + 1])
            left = [raw[a:b] for a, b, x in zip(begin[some].tolist(), end[some].tolist(), gone[some].tolist()) if not x]
            joined, removed = b" ".join(left), int(gone[some].sum())
            kept = joined.decode() if removed else text
            rows.append((len(left) + removed, removed, kept, hashlib.sha256(joined).hexdigest()))
        columns = list(zip(*rows)) or [()] * 4
        kinds = (pa.int64(), pa.int64(), pa.string(), pa.string())
        table = by_id(table)
        found = [pa.array(c, k) for c, k in zip(columns, kinds)]
        return pa.table([table.column("doc_id"), *found, table.column("others")], names=result.names)

    result = result.add("others", parts.schema["others"].dataType)
    answers = answered(parts.groupBy("part").applyInArrow(ask, ASKED), in_earlier_parts)
    return (
        parts.groupBy("part")
        .cogroup(answers.groupBy("part"))
        .applyInArrow(remove, result)
    )


def deduplicated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the passages of 13 words that earlier documents have."""
    return without_repeats(table(spark, folder, "documents")).drop("kept", "others")
