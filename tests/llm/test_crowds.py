"""Near duplicates: many near copies of one text are compared with a leader, not all with all."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickflow.llm import jaccard

COPIES = 600


def crowd(rng: np.random.Generator) -> list[np.ndarray]:
    """Made-up sets: copies of one set with few to many changes, some of them changed further, some only shortened."""
    first = rng.integers(0, 2**63, 100).astype(np.uint64)
    sets = [first]
    for _ in range(COPIES):
        base = sets[rng.integers(len(sets))] if rng.random() < 0.3 else first
        left = rng.permutation(base)[rng.integers(1, 13) :]
        added = 0 if rng.random() < 0.4 else 100 - len(left)
        sets.append(np.append(left, rng.integers(0, 2**63, max(added, 0)).astype(np.uint64)))
    return [np.unique(s) for s in sets]


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    shared = len(np.intersect1d(a, b))
    return 100 * shared >= percent * (len(a) + len(b) - shared)


@pytest.mark.parametrize("percent", [80, 90])
def test_a_crowd_keeps_its_links_without_a_list_of_all(spark, percent):
    sets = crowd(np.random.default_rng(percent))
    # Sets that have the same tenth of the first one's shingles share a key.
    tenths = [set(sets[0][k::10].tolist()) for k in range(10)]
    before = [{k for k, tenth in enumerate(tenths) if tenth <= set(s.tolist())} for s in sets]
    listed = spark.createDataFrame([(i, k) for i, keys in enumerate(before) for k in keys], "doc_id long, key long")
    table = spark.createDataFrame([(i, s.tobytes()) for i, s in enumerate(sets)], "doc_id long, shingles binary")
    keys, links = jaccard.around_leaders(listed, table, percent, longest=50)
    near = {row.a for row in links.filter("b = 0").collect()}
    after = [set() for _ in sets]
    for row in keys.collect():
        after[row.doc_id].add(row.key)
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if before[i] & before[j] and not {i, j} <= near and similar(a, b, percent):
                assert after[i] & after[j], (i, j)
    pairs = [sum(n * n for n in Counter(k for keys in lists for k in keys).values()) for lists in (before, after)]
    assert len(near) > COPIES / 3 and pairs[1] < pairs[0] / 4, pairs


def test_near_copies_do_not_meet_through_shorter_lists(spark):
    sets = crowd(np.random.default_rng(3))
    # All have one key, and each twenty of them another; a set outside the crowd has one of the shorter lists' keys.
    pairs = [(i, key) for i in range(COPIES) for key in (-1, i // 20)] + [(COPIES, 0)]
    table = spark.createDataFrame([(i, s.tobytes()) for i, s in enumerate(sets)], "doc_id long, shingles binary")
    listed = spark.createDataFrame(pairs, "doc_id long, key long")
    keys, links = jaccard.around_leaders(listed, table, 80, longest=50)
    assert keys.filter(F.col("key").between(-1, COPIES)).isEmpty()
    leader = links.first().b
    near = {row.a for row in links.collect()} | {leader}
    after = [set() for _ in sets]
    for row in keys.collect():
        after[row.doc_id].add(row.key)
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if not {i, j} <= near and similar(a, b, 80):
                assert after[i] & after[j], (i, j)
