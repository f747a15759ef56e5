"""Word counts, watermarks and window jobs against SQL and exact counts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from clickflow.plans import lateness as L
from clickflow.plans import words as WD
from tests.compare import duck


def test_lateness_quantiles_rank_bounds(spark, odd_dir):
    got = {(r.stream, r.q): r.delay_ms for r in L.approx_lateness_quantiles(spark, odd_dir).collect()}
    con = duck(odd_dir)
    for stream, n in con.sql("SELECT stream, count(*) FROM page_views GROUP BY 1").fetchall():
        delays = [
            d for (d,) in con.sql(
                f"SELECT recv_ms - ts_ms FROM page_views WHERE stream = '{stream}' ORDER BY 1"
            ).fetchall()
        ]
        last = None
        for q in L.QUANTILES:
            v = got[(stream, q)]
            lo = sum(1 for d in delays if d < v)
            hi = sum(1 for d in delays if d <= v)
            target = q * n
            assert lo - 0.001 * n <= target <= hi + 0.001 * n
            assert last is None or v >= last
            last = v


def test_frequent_words_are_found_among_many_rare_ones(spark, tmp_path):
    """More distinct words than the sketch tracks, and two words just above and below the support."""
    # Made-up lines: 20,000 rare words, "often" 2,800 times, "seldom" 2,000 times; a tenth of all is 2,480.
    rare = spark.range(20_000).select(F.concat(F.lit("w"), "id").alias("line"))
    often = spark.range(2_800).select(F.lit("often").alias("line"))
    seldom = spark.range(2_000).select(F.lit("seldom").alias("line"))
    lines = rare.union(often).union(seldom).withColumn("line_id", F.monotonically_increasing_id())
    lines.write.parquet(str(tmp_path / "word_lines.parquet"))
    got = {r.word: r["count"] for r in WD.approx_word_counts(spark, str(tmp_path), support=0.1).collect()}
    assert got == {"often": 2_800.0}
