"""The bucketed prefix scan equals a sequential fold, whatever the bucketing."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clickflow.operators import prefix
from clickflow.operators.prefix import with_arrival_bucket
from clickflow.operators.running import global_, keyed

# Made-up clicks: few users (one of them hot), few distinct arrival times so
# ties are common, event times in any order, some null URLs.
CLICK = st.tuples(
    st.sampled_from(["hot", "hot", "hot", "a", "b", "B", "b "]),
    st.one_of(st.none(), st.sampled_from(["/x", "/y", "/z"])),
    st.integers(min_value=-50, max_value=50),
    st.integers(min_value=0, max_value=12),
)


def fold(rows):
    """Sequential fold: per-user count, first url, max ts, previous seq; global max ts before."""
    out = {}
    per_user = {}
    seen_max = None
    for seq, user, url, ts, recv in sorted(rows, key=lambda r: (r[4], r[0])):
        state = per_user.setdefault(user, {"n": 0, "first": url, "max": None, "prev": None})
        state["n"] += 1
        state["max"] = ts if state["max"] is None else max(state["max"], ts)
        out[seq] = (state["n"], state["first"], state["max"], state["prev"], seen_max)
        state["prev"] = seq
        seen_max = ts if seen_max is None else max(seen_max, ts)
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(clicks=st.lists(CLICK, min_size=1, max_size=40), target=st.sampled_from([1, 3, 7, 1000]))
def test_scan_equals_fold(spark, clicks, target):
    rows = [(i + 1, u, url, ts, recv) for i, (u, url, ts, recv) in enumerate(clicks)]
    df = spark.createDataFrame(rows, "seq long, user_name string, url string, ts_ms long, recv_ms long")
    df = with_arrival_bucket(df, "recv_ms", target_rows=target, fewest=2)
    order = ("recv_ms", "seq")
    per_user = keyed(
        df,
        [
            prefix.running_count("n"),
            prefix.first_in_order("first", order, F.col("url")),
            prefix.running_max("mx", F.col("ts_ms")),
            prefix.previous_row("prev", order, F.struct(F.col("seq").alias("s"))),
        ],
    )
    both = global_(per_user, [prefix.running_max("seen", F.col("ts_ms"), inclusive=False)])
    got = {
        r.seq: (r.n, r.first, r.mx, None if r.prev is None else r.prev.s, r.seen)
        for r in both.collect()
    }
    assert got == fold(rows)


def test_hot_user_is_spread_over_buckets(spark):
    """A user holding a third of the rows is scanned by many small windows."""
    # Made-up clicks: user "hot" has every third row, spread over arrival time.
    n = 3000
    rows = [(i, "hot" if i % 3 == 0 else f"u{i % 97}", i // 2) for i in range(n)]
    df = spark.createDataFrame(rows, "seq long, user_name string, recv_ms long")
    target = 100
    bucketed = with_arrival_bucket(df, "recv_ms", target_rows=target, fewest=2)
    hot = bucketed.where(F.col("user_name") == "hot").groupBy(prefix.BUCKET).count()
    sizes = [r["count"] for r in hot.collect()]
    assert sum(sizes) == n // 3
    # Each (user, bucket) window holds about a bucket's share of the rows, not
    # the user's whole history.
    assert len(sizes) >= n // target - 1
    assert max(sizes) <= 2 * target
    counted = keyed(bucketed, [prefix.running_count("n")])
    got = counted.where(F.col("user_name") == "hot").agg(F.max("n"), F.count(F.lit(1))).first()
    assert tuple(got) == (n // 3, n // 3)
