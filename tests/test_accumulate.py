"""Accumulators: merged states say the same as all values together, within the stated error."""

from __future__ import annotations

import numpy as np
import pytest

from clickflow.operators import accumulate
from clickflow.operators.accumulate import Digest, Mean, accumulated


@pytest.mark.parametrize("draw", ["lognormal", "integers", "ascending", "constant"])
def test_digests_keep_their_rank_error_however_they_are_merged(draw):
    rng = np.random.default_rng(1)
    values = {
        "lognormal": rng.lognormal(8, 2, 300_000),
        "integers": rng.integers(0, 50, 300_000).astype(float),
        "ascending": np.arange(300_000.0),
        "constant": np.full(300_000, 7.3),
    }[draw]
    digest = Digest({str(q): q for q in (0.01, 0.5, 0.9, 0.999)})
    parts = np.split(values, np.sort(rng.integers(0, len(values), 300)))
    states = [digest.add(part) for part in parts if len(part)]
    while len(states) > 1:
        states = [digest.merge(states[i : i + 7]) for i in range(0, len(states), 7)]
    n, *found = digest.result(states[0])
    assert n == len(values) and len(states[0]) <= 2 * 2001
    values.sort()
    for q, value in zip((0.01, 0.5, 0.9, 0.999), found):
        low, high = (np.searchsorted(values, value, side=side) / n for side in ("left", "right"))
        assert low - 0.005 <= q <= high + 0.005


def test_few_values_are_kept_exactly():
    for n in range(1, 101):
        values = np.arange(n) * 3.0
        _, median = Digest({"m": 0.5}).result(Digest({"m": 0.5}).add(values[::-1]))
        assert median == values[-(-n // 2) - 1]


def test_results_by_key(spark, monkeypatch):
    monkeypatch.setattr(accumulate, "WAITING", 10)
    rows = spark.range(1000).selectExpr("IF(id % 3 = 0, 'all', concat('k', id % 100)) AS page", "IF(id = 5, null, id) AS took")
    found = {r.page: (r.n, r.mean) for r in accumulated(rows, "page", "took", Mean()).collect()}
    expected = {r.page: (r.n, r.mean) for r in rows.groupBy("page").agg({"took": "avg", "*": "count"}).toDF("page", "mean", "n").collect()}
    expected["k5"] = (expected["k5"][0] - 1, expected["k5"][1])
    assert {(k, i): x for k, v in found.items() for i, x in enumerate(v)} == pytest.approx(
        {(k, i): x for k, v in expected.items() for i, x in enumerate(v)}
    )


def test_no_rows_give_no_result(spark):
    rows = spark.createDataFrame([("a", None)], "page string, took double")
    assert accumulated(rows, "page", "took", Mean()).count() == 0
