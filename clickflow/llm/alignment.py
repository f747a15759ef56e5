"""Align the tokens that two tokenizers make of the same texts.

Both tokenizers cut a text's bytes into tokens. Where tokens of both end at
the same byte, the text can be cut without breaking any of them. The tokens
between two neighbouring cuts form a group, such as two tokens of the one
against three of the other. Within a group, tokens that share bytes are linked.
Over a whole corpus the links tell which token of the one vocabulary stands for
which of the other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickflow.llm.common import settled, table
from clickflow.llm.vocabularies import Encoder, TokenizerFile, encoder, in_shares
from clickflow.session import ship_package

#: Bytes of text aligned at once, a part. A task needs about 150 times as much memory, or as its longest text.
PART_BYTES = 2_000_000
PAIRS = "array<struct<a: int, b: int, documents: int>>"
ALIGNED = f"doc_id long, part long, n_a long, n_b long, n_groups long, groups string, links binary, pairs {PAIRS}"
COUNTED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
#: How one link of a document is packed: its pair's place in the part's list, and how often it occurs.
LINK = np.dtype([("pair", "<u4"), ("times", "<u4")])


def shared_cuts(
    a_ends: np.ndarray, b_ends: np.ndarray, first: np.ndarray, last: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The tokens of A, and those of B, in order, after which the text can be cut.

    ``a_ends`` and ``b_ends`` say where the tokens end, ascending over all
    texts. Text ``i`` has the tokens ``first[i]`` to ``last[i] - 1`` of A, and a
    cut after its last one. All texts are divided side by side: in each
    interval of tokens the cut nearest to the middle is located by bisection
    among the ends of B, and both halves go to the next round. Intervals
    without a cut are done.
    """
    a_cuts, b_cuts = [last - 1], [np.searchsorted(b_ends, a_ends[last - 1])]
    while len(first):
        middle, length = (first + last) // 2 - 1, last - first
        found, met = np.full((2, len(first)), -1)
        open_, near, far = np.flatnonzero(length > 1), 0, 1
        while len(open_):
            # Look on both sides of the middle, each time twice as far.
            steps = np.arange(near, far)
            steps = np.stack([-steps, steps], axis=1).ravel()[near == 0 :]
            at = middle[open_, None] + steps
            inside = (at >= first[open_, None]) & (at < last[open_, None] - 1)
            ends = a_ends[np.where(inside, at, 0)]
            b_at = np.searchsorted(b_ends, ends)
            hit = inside & (b_ends[b_at] == ends)
            best = hit.argmax(axis=1)
            some = hit[np.arange(len(open_)), best]
            found[open_[some]], met[open_[some]] = at[some, best[some]], b_at[some, best[some]]
            near, far = far, 2 * far
            open_ = open_[~some & (length[open_] > 2 * near - 1)]
        split = found >= 0
        a_cuts.append(found[split])
        b_cuts.append(met[split])
        first, last = (
            np.concatenate([first[split], found[split] + 1]),
            np.concatenate([found[split] + 1, last[split]]),
        )
    return np.sort(np.concatenate(a_cuts)), np.sort(np.concatenate(b_cuts))


def token_bytes(known: Encoder, library: str) -> pa.Array:
    """The bytes that each token of a vocabulary stands for."""
    pieces = [known.piece(i) or "" for i in range(known.size)]
    if library == "sentencepiece":
        return pa.array(
            [bytes([int(p[3:5], 16)]) if known.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)],
            pa.large_binary(),
        )
    # Byte-level vocabularies write printable bytes as themselves, the others as the characters from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in printable}
    letters |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in set(printable))}
    return pa.array([bytes(letters.get(c, 63) for c in p) for p in pieces], pa.large_binary())


class _Side:
    """One tokenizer: its tokens' bytes, and how a list of groups writes their ids."""

    def __init__(self, file: TokenizerFile, adds_space: bool, closing: str) -> None:
        self.encoder, self.lead = encoder(file), "" if adds_space else " "
        self.bytes = token_bytes(self.encoder, file.library)
        self.lengths = np.diff(np.frombuffer(self.bytes.buffers()[1], np.int64, self.encoder.size + 1)).astype(np.int32)
        #: Every id before a comma, before the sign that closes this side of a group, and at the very end.
        self.written = [f"{i}{sign}" for sign in (",", closing, "") for i in range(self.encoder.size)]

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All tokens one after the other, and how many each text has."""
        found = self.encoder.ids([self.lead + text if text else "" for text in texts])
        return np.frombuffer(b"".join(found), np.int32), np.array([len(ids) // 4 for ids in found], np.int64)

    def joined(self, ids: np.ndarray) -> np.ndarray:
        """The bytes of tokens, put together."""
        taken = self.bytes.take(pa.array(ids))
        return np.frombuffer(taken.buffers()[2] or b"", np.uint8)


def _bounds(counts: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(counts)])


def _faithful(side: _Side, ids: np.ndarray, counts: np.ndarray, texts: list[bytes]) -> np.ndarray:
    """Which texts the tokens give back, byte by byte."""
    joined, bounds = side.joined(ids), _bounds(counts)
    ends = _bounds(side.lengths[ids])[bounds]
    return np.array([joined[s:e].tobytes() == text for s, e, text in zip(ends, ends[1:], texts)], bool)


def _align(part: int, rows: pa.RecordBatch, a: _Side, b: _Side, written: pa.Array) -> pa.RecordBatch:
    texts = [text or "" for text in rows.column("text").to_pylist()]
    spaced = [b" " + text.encode() if text else b"" for text in texts]
    (a_ids, a_counts), (b_ids, b_counts) = a.encode(texts), b.encode(texts)
    good = _faithful(a, a_ids, a_counts, spaced) & _faithful(b, b_ids, b_counts, spaced)
    a_ids, b_ids = a_ids[np.repeat(good, a_counts)], b_ids[np.repeat(good, b_counts)]
    a_counts, b_counts = a_counts * good, b_counts * good
    a_bounds, b_bounds = _bounds(a_counts), _bounds(b_counts)
    a_ends, b_ends = (np.cumsum(side.lengths[ids], dtype=np.int32) for side, ids in ((a, a_ids), (b, b_ids)))

    some = a_counts > 0
    a_last, b_last = shared_cuts(a_ends, b_ends, a_bounds[:-1][some], a_bounds[1:][some])
    groups = np.diff(np.searchsorted(a_last, a_bounds))

    # Tokens in the order of the groups: each token moves behind those of the other side that come first.
    a_closes, b_closes = np.zeros(len(a_ids), np.int64), np.zeros(len(b_ids), np.int64)
    a_closes[a_last], b_closes[b_last] = 1, 1
    b_closes[b_bounds[1:][some] - 1] = 2
    a_group, b_group = np.cumsum(a_closes) - a_closes, np.cumsum(b_closes > 0) - (b_closes > 0)
    order = np.empty(len(a_ids) + len(b_ids), np.int64)
    b_before = np.concatenate([[0], b_last + 1])
    order[np.arange(len(a_ids)) + b_before[a_group]] = a_ids + a_closes * a.encoder.size
    order[np.arange(len(b_ids)) + (a_last + 1)[b_group]] = b_ids + b_closes * b.encoder.size + len(a.written)
    text = written.take(pa.array(order))
    offsets = np.frombuffer(text.buffers()[1], np.int64, len(order) + 1)[a_bounds + b_bounds]
    listed = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets), text.buffers()[2] or pa.py_buffer(b""))

    # Each stretch between neighbouring ends lies in one token of both sides, which is a link.
    own = np.delete(b_ends, b_last)
    only_b = np.zeros(len(a_ends) + len(own), bool)
    only_b[np.arange(len(own)) + np.searchsorted(a_ends, own)] = True
    ends_b = only_b.copy()
    ends_b[~only_b] = a_closes
    a_at, b_at = (np.cumsum(ended) - ended for ended in (~only_b, ends_b))
    pairs, pair = np.unique(a_ids[a_at].astype(np.int64) << 32 | b_ids[b_at], return_inverse=True)
    document = np.repeat(np.arange(len(texts)), a_counts + b_counts - groups)
    keys, times = np.unique(document * max(len(pairs), 1) + pair, return_counts=True)
    links = np.empty(len(keys), LINK)
    links["pair"], links["times"] = keys % max(len(pairs), 1), times
    cuts = np.searchsorted(keys, np.arange(len(texts) + 1) * max(len(pairs), 1)).tolist()
    packed = [links[s:e].tobytes() for s, e in zip(cuts, cuts[1:])]

    # The part's distinct pairs stand in its first row.
    values = (pairs >> 32, pairs & 0xFFFFFFFF, np.bincount(links["pair"], minlength=len(pairs)))
    entries = pa.StructArray.from_arrays([pa.array(v.astype(np.int32)) for v in values], ["a", "b", "documents"])
    ends = pa.array([0, *[len(pairs)] * len(texts)], pa.int32())
    return pa.record_batch(
        [
            rows.column("doc_id").cast(pa.int64()),
            pa.array(np.full(len(texts), part)),
            *(pa.array(n.astype(np.int64)) for n in (a_counts, b_counts, groups)),
            listed.cast(pa.string()),
            pa.array(packed, pa.binary()),
            pa.ListArray.from_arrays(ends, entries),
        ],
        names=["doc_id", "part", "n_a", "n_b", "n_groups", "groups", "links", "pairs"],
    )


def aligned(docs: DataFrame, a: TokenizerFile, b: TokenizerFile, part_bytes: int = PART_BYTES) -> DataFrame:
    """Align each text, with a space before it, as ``a`` and ``b`` encode it.

    ``a`` is a byte-level vocabulary, ``b`` one that puts the space there itself.
    ``groups`` lists the ids of each group, ``a1,a2|b1;a3|b2,b3``. Texts that are
    null or empty, or that the tokens of either side do not give back, have no
    tokens. ``part``, ``links`` and ``pairs`` are for :func:`id_pairs` and
    :func:`with_link_counts`, which need this table written.
    """
    ship_package(docs.sparkSession)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sides = _Side(a, False, "|"), _Side(b, True, ";")
        written = pa.array([*sides[0].written, *sides[1].written], pa.large_string())
        first = TaskContext.get().partitionId() << 32
        for i, rows in enumerate(in_shares(batches, "text", part_bytes)):
            yield _align(first + i, rows, *sides, written)

    return docs.select("doc_id", "text").mapInArrow(align, ALIGNED)


def id_pairs(alignment: DataFrame) -> DataFrame:
    """Linked ids of both vocabularies: ``a``, ``b``, the number of ``documents`` that link them, and ``best``.

    ``best`` marks the pairs with the most documents among those of their ``a``.
    """
    pairs = alignment.select(F.inline("pairs")).groupBy("a", "b").agg(F.sum("documents").alias("documents"))
    return pairs.withColumn("best", F.col("documents") == F.max("documents").over(Window.partitionBy("a")))


def with_link_counts(alignment: DataFrame, pairs: DataFrame) -> DataFrame:
    """For each text the number of links, of those to a best pair, and the sum of their pairs' documents."""
    listed = alignment.filter(F.size("pairs") > 0).select("part", F.posexplode("pairs")).select("part", "pos", "col.a", "col.b")
    told = listed.join(pairs, ["a", "b"]).select(F.col("part").alias("_part"), "pos", "documents", "best")

    def count(rows: pa.Table, told: pa.Table) -> pa.Table:
        told = told.sort_by("pos")
        documents, best = (told.column(c).to_numpy() for c in ("documents", "best"))
        sums = []
        for packed in rows.column("links").to_pylist():
            links = np.frombuffer(packed, LINK)
            at, times = links["pair"], links["times"].astype(np.int64)
            sums.append((times.sum(), times[best[at].astype(bool)].sum(), (times * documents[at]).sum()))
        columns = np.array(sums, np.int64).reshape(-1, 3).T
        kept = rows.select(["doc_id", "n_a", "n_b", "n_groups"])
        for name, values in zip(("n_links", "n_best", "count_sum"), columns):
            kept = kept.append_column(name, pa.array(values))
        return kept.append_column("groups_sha256", rows.column("groups_sha256"))

    return alignment.drop("pairs").groupBy("part").cogroup(told.groupBy("_part")).applyInArrow(count, COUNTED)


def aligned_documents(
    spark: SparkSession, folder: str, a: str = "byte_bpe_50k.json", b: str = "piece_bpe_32k.model"
) -> DataFrame:
    """Align all documents and tell how well their links agree with those of the whole corpus."""
    files = TokenizerFile.read(a, plain=True), TokenizerFile.read(b, plain=True)
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    texts = aligned(table(spark, folder, "documents"), *files)
    alignment = settled(texts.withColumn("groups_sha256", digest).drop("groups"), "token-alignment")
    return with_link_counts(alignment, id_pairs(alignment))
