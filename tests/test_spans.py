"""Jobs that line several logs up in time, against plain loops over all rows."""

from collections import Counter

import pytest

from tests import models
from tests.helpers import assert_same, load, rows, ts
from vidpulse.operators import metrics as mt
from vidpulse.operators.spans import global_viewer_gate
from vidpulse.plans import chat, metrics, spans

FREEZE_US = 5_000_000
FOREVER = 1 << 62


@pytest.fixture(scope="module", params=["sf01", "odd_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def frames(tables):
    return models.by_stream(models.video_frames(load(tables, "video_records"))[0])


@pytest.fixture(scope="module")
def memberships(tables):
    return models.presence(load(tables, "viewer_events"))


@pytest.fixture(scope="module")
def messages(spark, tables):
    return rows(chat.chat_writer(spark, tables))


def _within(frames, stream, start, end):
    return [f for f in frames.get(stream, []) if start <= f["received_at"] < end] if stream is not None else []


def _gaps(times):
    return [b - a for a, b in zip(times, times[1:]) if b - a > FREEZE_US]


def test_viewer_experience(spark, tables, frames, memberships):
    newest = max(f["received_at"] for g in frames.values() for f in g)
    want = []
    for m in memberships:
        seen = _within(frames, m["stream_id"], m["joined_at"], FOREVER if m["left_at"] is None else m["left_at"])
        end = newest if m["left_at"] is None else m["left_at"]
        freezes = _gaps([f["received_at"] for f in seen] + [end]) if seen else []
        want.append({"stream_id": m["stream_id"], "sid": m["sid"], "join_seq": m["join_seq"], "frames": len(seen),
                     "first_frame_ms": (seen[0]["received_at"] - m["joined_at"]) / 1000 if seen else None,
                     "avg_latency_ms": sum(f["latency_ms"] for f in seen) / len(seen) if seen else None,
                     "freezes": len(freezes), "frozen_ms": sum(freezes) / 1000})
    assert any(w["freezes"] for w in want) and any(not w["frames"] for w in want)
    assert_same(rows(spans.viewer_experience(spark, tables)), want, ["stream_id", "sid", "join_seq"])


def test_broadcast_report(spark, tables, frames, memberships, messages):
    want = []
    for s in models.sessions(load(tables, "control_events")):
        start, end = s["started_at"], FOREVER if s["ended_at"] is None else s["ended_at"]
        seen = _within(frames, s["stream_id"], start, end)
        there = [(max(start, m["joined_at"]), min(end, FOREVER if m["left_at"] is None else m["left_at"]), m["sid"])
                 for m in memberships if m["stream_id"] == s["stream_id"]]
        there = [t for t in there if t[0] < t[1]]
        want.append({
            **{k: s[k] for k in ("producer_id", "started_seq", "stream_id", "started_at", "ended_at")},
            "frames": len(seen), "avg_latency_ms": sum(f["latency_ms"] for f in seen) / len(seen) if seen else None,
            "stalls": len(_gaps([f["received_at"] for f in seen])), "viewers": len({sid for *_, sid in there}),
            "peak_viewers": max((sum(a <= at < b for a, b, _ in there) for at, *_ in there), default=0),
            "chat_messages": sum(m["stream_id"] == s["stream_id"] and start <= m["timestamp"] < end for m in messages)})
    assert any(w["peak_viewers"] > 1 for w in want) and any(w["chat_messages"] for w in want)
    assert_same(rows(spans.broadcast_report(spark, tables)), want, ["producer_id", "started_seq"])


def test_chat_video_sync(spark, tables, frames, messages):
    want = []
    for m in messages:
        shown = [f for f in frames.get(m["stream_id"], []) if f["received_at"] <= m["timestamp"]]
        last = max(shown, key=lambda f: (f["received_at"], f["offset"], f["partition"]), default=None)
        want.append({**{k: m[k] for k in ("kafka_partition", "kafka_offset", "stream_id", "timestamp")},
                     "frame_partition": last and last["partition"], "frame_offset": last and last["offset"],
                     "frame_age_ms": last and (m["timestamp"] - last["received_at"]) / 1000})
    assert_same(rows(spans.chat_video_sync(spark, tables)), want, ["kafka_partition", "kafka_offset"])


def test_global_viewer_gate(spark, tables, frames, memberships):
    covering = [(m["joined_at"], FOREVER if m["left_at"] is None else m["left_at"]) for m in memberships]
    covering = [c for c in covering if c[0] < c[1]]
    want = []
    for f in (f for g in frames.values() for f in g):
        at = f["received_at"]
        taken = min((max(a, at) for a, b in covering if b > at), default=None)
        want.append({**{k: f[k] for k in ("partition", "offset", "stream_id", "received_at")}, "taken_at": taken,
                     "waited_ms": None if taken is None else (taken - at) / 1000})
    assert_same(rows(spans.global_viewer_gate(spark, tables)), want, ["partition", "offset"])


def test_gate_opens_for_the_next_viewer(spark):
    frames = spark.createDataFrame([(0, i, "a", ts(t)) for i, t in enumerate([5, 10, 20, 25, 90])],
                                   "partition int, offset bigint, stream_id string, received_at timestamp")
    presence = spark.createDataFrame([("b", ts(10), ts(20)), ("b", ts(22), ts(22)), ("c", ts(30), ts(40))],
                                     "stream_id string, joined_at timestamp, left_at timestamp")
    got = {r["offset"]: r["taken_at"] for r in rows(global_viewer_gate(frames, presence))}
    assert got == {0: 10, 1: 10, 2: 30, 3: 30, 4: None}


def test_replay_consistency(spark, tables):
    def stored(name):
        found = rows(mt.metric_rows(mt.validated_metrics(spark.read.parquet(f"{tables}/{name}.parquet"))))
        return {(r["stream_id"], r["metrics_timestamp"]): r for r in found}

    topic, replay = stored("metric_records"), stored("replay_metric_records")
    want = []
    for key in topic.keys() | replay.keys():
        t, r = topic.get(key), replay.get(key)
        differ = [m for m in mt.MEASURES if t and r and t[m] != r[m] and not (t[m] != t[m] and r[m] != r[m])]
        diff = lambda m: r[m] - t[m] if t and r else None
        want.append({"stream_id": key[0], "metrics_timestamp": key[1],
                     "status": "topic_only" if not r else "replay_only" if not t else "drift" if differ else "same",
                     "drifted": ",".join(differ) if t and r else None, "frame_count_diff": diff("frame_count"),
                     "viewer_count_diff": diff("viewer_count"), "latency_diff_ms": diff("average_latency_ms")})
    assert len(Counter(w["status"] for w in want)) == 4
    assert_same(rows(metrics.metrics_replay_consistency(spark, tables)), want, ["stream_id", "metrics_timestamp"])
