import pytest

from tests import models
from tests.helpers import assert_same, load, rows, ts
from vidpulse.operators import control as ct
from vidpulse.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf01", "odd_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_sessions_match_model(spark, tables):
    want = models.sessions(load(tables, "control_events"))
    got = rows(ct.broadcast_sessions(read_table(spark, tables, "control_events")))
    assert_same(got, want, ["producer_id", "started_seq"])


def test_sessions_worked_example(spark):
    acts = [("stop", None), ("start", "x"), ("start", "y"), ("stop", None), ("start", "y"), ("fail", None)]
    ev = spark.createDataFrame([("p", i, ts(i * 1_000_000), a, s) for i, (a, s) in enumerate(acts)],
                               "producer_id string, seq bigint, event_time timestamp, action string, stream_id string")
    got = [(r["stream_id"], r["end_action"], r["error"], r["refused_starts"])
           for r in ct.broadcast_sessions(ev).orderBy("started_seq").collect()]
    assert got == [("x", "stop", None, 1), ("y", "fail", "Stream ended unexpectedly", 0)]


def test_concurrent_streams_brute_force(spark, tables):
    ev = read_table(spark, tables, "control_events")
    sess = models.sessions(load(tables, "control_events"))
    got = rows(ct.concurrent_streams(ev, ct.broadcast_sessions(ev)))
    first = min(s["started_at"] for s in sess)
    last = max(r["event_time"] for r in rows(ev))
    m = first - first % 60_000_000
    want = []
    while m <= last:
        n = sum(1 for s in sess if s["started_at"] <= m and (s["ended_at"] is None or s["ended_at"] > m))
        want.append({"minute_start": m, "active_producers": n})
        m += 60_000_000
    assert_same(got, want, ["minute_start"])
