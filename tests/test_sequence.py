"""The blocked helpers equal plain per-key windows, whatever the block size."""

import statistics

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from vidpulse.operators import sequence as seq

ROWS = st.lists(st.tuples(st.sampled_from(["a", "b", None]), st.integers(0, 40), st.integers(-3, 3)),
                min_size=1, max_size=60)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def _df(spark, rows):
    data = [(k, i, t, v) for i, (k, t, v) in enumerate(rows)]
    return spark.createDataFrame(data, "k string, i bigint, t bigint, v bigint")


def _groups(rows):
    out = {}
    for i, (k, t, v) in enumerate(rows):
        out.setdefault(k, []).append((t, i, v))
    return {k: sorted(g) for k, g in out.items()}


@SETTINGS
@given(rows=ROWS, block=st.integers(1, 7))
def test_running_sum_any_block(spark, rows, block):
    got = seq.running_sum(_df(spark, rows), ["k"], ["t", "i"], F.col("v"), F.floor(F.col("t") / block), "s")
    got = {r["i"]: r["s"] for r in got.collect()}
    for g in _groups(rows).values():
        total = 0
        for t, i, v in g:
            total += v
            assert got[i] == total


@SETTINGS
@given(rows=ROWS, block=st.integers(1, 7))
def test_neighbours_any_block(spark, rows, block):
    df = _df(spark, rows)
    nxt = {r["i"]: r["next_i"] for r in
           seq.with_neighbour(df, ["k"], ["t", "i"], F.floor(F.col("t") / block), ["i"], "next").collect()}
    prv = {r["i"]: r["prev_i"] for r in
           seq.with_neighbour(df, ["k"], ["t", "i"], F.floor(F.col("t") / block), ["i"], "prev").collect()}
    for g in _groups(rows).values():
        order = [i for _, i, _ in g]
        for a, b in zip(order, order[1:]):
            assert nxt[a] == b and prv[b] == a
        assert nxt[order[-1]] is None and prv[order[0]] is None


@SETTINGS
@given(rows=ROWS, block=st.integers(4, 9), width=st.integers(2, 4))
def test_rolling_rows_any_block(spark, rows, block, width):
    df = seq.row_index(_df(spark, rows), ["k"], ["t", "i"], F.floor(F.col("t") / 5))
    got = seq.rolling_rows(df, ["k"], "_idx", width, {"sd": F.stddev_samp("v"), "n": F.count("v")},
                           block_rows=block)
    got = {r["i"]: (r["sd"], r["n"]) for r in got.collect()}
    for g in _groups(rows).values():
        vals = [v for _, _, v in g]
        for pos, (_, i, _) in enumerate(g):
            window = vals[max(0, pos - width + 1): pos + 1]
            sd, n = got[i]
            assert n == len(window)
            if len(window) >= 2:
                assert abs(sd - statistics.stdev(window)) < 1e-9
            else:
                assert sd is None


@SETTINGS
@given(rows=ROWS, block=st.integers(2, 9), span=st.integers(1, 5))
def test_trailing_count_any_block(spark, rows, block, span):
    got = seq.trailing_range_count(_df(spark, rows), ["k"], "t", span, "c", block_us=max(block, span + 1))
    got = {r["i"]: r["c"] for r in got.collect()}
    for g in _groups(rows).values():
        for t, i, _ in g:
            assert got[i] == sum(1 for t2, _, _ in g if t - span <= t2 < t)


@SETTINGS
@given(rows=ROWS, block=st.integers(1, 7))
def test_running_max_any_block(spark, rows, block):
    got = seq.running_agg(_df(spark, rows), ["k"], ["t", "i"], F.col("v"), F.floor(F.col("t") / block), "m",
                          "max", inclusive=False)
    got = {r["i"]: r["m"] for r in got.collect()}
    for g in _groups(rows).values():
        best = None
        for t, i, v in g:
            assert got[i] == best
            best = v if best is None else max(best, v)


def test_rows_are_shuffled_once(spark):
    rows = spark.range(1000).selectExpr("id % 3 as k", "id as t", "cast(id as string) as payload")
    block = F.floor(F.col("t") / 100)
    for df in (seq.running_sum(rows, ["k"], ["t"], F.lit(1), block, "n"), seq.with_neighbour(rows, ["k"], ["t"], block, ["t"])):
        plan = df._jdf.queryExecution().optimizedPlan().toString() + df._jdf.queryExecution().sparkPlan().toString()
        assert "Join" not in plan
