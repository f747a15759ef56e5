"""Exact top-k inner-product search with the threshold algorithm over sorted per-dimension lists.

Vectors are dealt into blocks. Each block keeps one list per dimension, sorted
by that component. A query reads its lists from the end that suits the sign of
its component. The components at one depth of all lists give a bound: a vector
not seen down to that depth cannot score more. The search stops at the first
depth whose bound is below the k-th score found, so results are exact. Blocks
are searched independently and their best k are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickflow.llm.common import settled, table
from clickflow.session import ship_package

#: Vectors in one block and queries in one pack.
BLOCK_ROWS = 16_384
PACK_ROWS = 1_024
#: Depth of the lists that the first round reads.
FIRST_DEPTH = 16


def scaled_integers(vector: Column, scale: int) -> Column:
    """``floor(scale * x)`` of every component as long; null unless all components are finite numbers."""
    values = F.transform(vector, lambda x: x.cast("double"))
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.when(finite, F.transform(values, lambda x: F.floor(x * scale)))


def _packed(rows: DataFrame, size: int, name: str) -> DataFrame:
    """Rows ``id``, ``v`` packed into one row per ``size`` vectors of one length: ``width``, ``<name>_ids``, ``<name>``."""

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("id", kind="stable")
        matrix = np.stack(group["v"].to_numpy()).astype(np.int64)
        ids = group["id"].to_numpy(np.int64)
        return pd.DataFrame({"width": [matrix.shape[1]], f"{name}_ids": [ids.tobytes()], name: [matrix.tobytes()]})

    parts = max(1, -(-rows.count() // size))
    keyed = rows.withColumn("_part", F.pmod(F.xxhash64("id"), F.lit(parts)))
    return keyed.groupBy("_part", F.size("v")).applyInPandas(pack, f"width int, {name}_ids binary, {name} binary")


def search_block(
    queries: np.ndarray, query_ids: np.ndarray, block: np.ndarray, block_ids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The best ``k`` of one block for each query: arrays of query id, vector id and score.

    ``block_ids`` ascend, so on equal scores the earlier row wins.
    """
    rows, width = block.shape
    most = float(np.abs(queries).max(initial=0)) * float(np.abs(block).max(initial=0)) * width
    number = np.float64 if most * (rows + 1) < 2**52 else object
    order = np.argsort(-block, axis=0, kind="stable")
    lists = np.take_along_axis(block, order, axis=0)
    up, down = np.maximum(queries, 0).astype(number), np.minimum(queries, 0).astype(number)
    depths = np.unique(np.minimum(FIRST_DEPTH * 2 ** np.arange(40 if rows > FIRST_DEPTH else 1), rows)) - 1
    bounds = up @ lists[depths].T.astype(number) + down @ lists[rows - 1 - depths].T.astype(number)
    exact, found = block.astype(number), []

    def best(query: int, seen: np.ndarray, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        other = block_ids[seen] != query_ids[query]
        seen, scores = seen[other], scores[other]
        rank = scores * rows - seen
        if len(rank) > k:
            top = np.argpartition(-rank, k - 1)[:k] if number is np.float64 else np.argsort(-rank)[:k]
            seen, scores = seen[top], scores[top]
        return seen, scores

    def reach(query: int, depth: int) -> np.ndarray:
        """Rows that the lists hold down to ``depth``."""
        ends = np.where(queries[query] >= 0, 0, rows - depth - 1)
        return np.unique(order[ends[:, None] + np.arange(depth + 1), np.arange(width)[:, None]])

    whole = []
    for query in range(len(queries)):
        seen = reach(query, depths[0])
        seen, scores = best(query, seen, exact[seen] @ queries[query].astype(number))
        enough = bounds[query] < scores.min() if len(scores) == k else np.zeros(len(depths), bool)
        stop = int(np.argmax(enough)) if enough.any() else len(depths) - 1
        if stop and (depths[stop] + 1) * width >= rows:
            whole.append(query)  # down to this depth the lists name about every row
            continue
        if stop:
            seen = reach(query, depths[stop])
            seen, scores = best(query, seen, exact[seen] @ queries[query].astype(number))
        found.append((query, seen, scores))
    for start in range(0, len(whole), 128):
        some = whole[start : start + 128]
        for query, scores in zip(some, queries[some].astype(number) @ exact.T):
            found.append((query, *best(query, np.arange(rows), scores)))
    lengths = [len(seen) for _, seen, _ in found]
    return (
        np.repeat(query_ids[[query for query, _, _ in found]], lengths),
        block_ids[np.concatenate([seen for _, seen, _ in found])],
        np.concatenate([scores for _, _, scores in found]).astype(np.int64),
    )


def top_k(queries: DataFrame, vectors: DataFrame, k: int = 20, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query, never the query's own id.

    Both inputs have ``id`` long and ``v``, an array of integers; rows where
    either is null take no part, and only vectors of one length are compared.
    Ties go to the smaller id. Repeated rows count as separate candidates.
    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``.
    """
    ship_package(vectors.sparkSession)
    whole = "id is not null and v is not null and size(v) > 0"
    blocks = settled(_packed(vectors.filter(whole), block_rows, "block"), "vector-blocks")
    packs = settled(_packed(queries.filter(whole), PACK_ROWS, "pack"), "query-packs")
    numbered = blocks.withColumn("_block", F.xxhash64("block_ids"))
    names = numbered.select("width", "_block")

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                q, x = (np.frombuffer(b, np.int64).reshape(-1, row.width) for b in (row.pack, row.block))
                ids = np.frombuffer(row.pack_ids, np.int64), np.frombuffer(row.block_ids, np.int64)
                query_id, vec_id, score = search_block(q, ids[0], x, ids[1], k)
                yield pd.DataFrame({"query_id": query_id, "vec_id": vec_id, "score": score})

    # Each pack of queries visits every block; only packs are repeated, not the vectors.
    visits = packs.join(names, "width").join(numbered, ["width", "_block"])
    tasks = visits.repartition(F.xxhash64("_block", "pack_ids"))
    found = tasks.mapInPandas(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """For every 20th embedding, its 20 best partners among all others by integer inner product."""
    vectors = table(spark, folder, "embeddings").select(
        F.col("vec_id").alias("id"), scaled_integers(F.col("embedding"), 64).alias("v")
    )
    return top_k(vectors.filter("id % 20 = 0"), vectors, k=20)
