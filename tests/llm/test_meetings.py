"""Near duplicates: sets are compared if they share a key, not because others connect them."""

from __future__ import annotations

from collections import defaultdict

from clickflow.llm.jaccard import TILE, meetings


def test_sets_meet_those_that_share_a_key_and_few_others(spark):
    size = 20 * TILE
    # A long chain: each set shares a key with the next one only.
    pairs = [(i, key) for i in range(size) for key in (i, i + 1)]
    met = meetings(spark.createDataFrame(pairs, "doc_id long, key long"), size).collect()
    places = defaultdict(set)
    for row in met:
        places[row.node].add((row.low, row.high))
    assert all(places[i] & places[i + 1] for i in range(size - 1))
    assert len(met) <= 3 * size


def test_a_large_neighbourhood_fills_several_tiles(spark):
    size = 4 * TILE
    met = meetings(spark.createDataFrame([(i, 7) for i in range(size)], "doc_id long, key long"), size).collect()
    held = defaultdict(set)
    for row in met:
        held[row.tile].add(row.node)
    assert len(held) == 4 and max(map(len, held.values())) < 2 * TILE
    assert len(met) == 4 * size
