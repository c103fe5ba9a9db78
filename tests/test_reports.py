"""Reports checked against brute-force loops over the models' rows."""

import math
from collections import defaultdict

import pytest

from tests import models
from tests.helpers import assert_same, load, rows
from vidpulse.plans import chat, control, metrics, video, viewers


@pytest.fixture(scope="module", params=["sf01", "odd_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def frames(tables):
    return models.video_frames(load(tables, "video_records"))[0]


@pytest.fixture(scope="module")
def memberships(tables):
    return models.presence(load(tables, "viewer_events"))


def test_frame_throughput(spark, tables, frames):
    groups = defaultdict(list)
    for f in frames:
        groups[(f["stream_id"], f["received_at"] - f["received_at"] % 5_000_000)].append(f)
    want = []
    for (sid, p), g in groups.items():
        last = max(g, key=lambda f: (f["received_at"], f["offset"]))
        want.append({"stream_id": sid, "period_start": p, "frames": len(g),
                     "fps": math.floor(len(g) / 5 * 10 + 0.5) / 10, "last_latency_ms": last["latency_ms"]})
    assert_same(rows(video.frame_throughput(spark, tables)), want, ["stream_id", "period_start"])


def test_cap_frame_rate(spark, tables, frames):
    best = {}
    for f in frames:
        k = (f["stream_id"], f["sent_at"] * 30 // 1_000_000)
        if k not in best or (f["sent_at"], f["partition"], f["offset"]) < \
                (best[k]["sent_at"], best[k]["partition"], best[k]["offset"]):
            best[k] = f
    want = [{"partition": f["partition"], "offset": f["offset"], "stream_id": f["stream_id"],
             "sent_at": f["sent_at"], "slot": k[1]} for k, f in best.items()]
    assert_same(rows(video.cap_frame_rate(spark, tables)), want, ["partition", "offset"])


def test_all_chunk_frames_and_running_totals(spark, tables):
    recs = models.distinct_by(load(tables, "video_records"), "partition", "offset")
    want = []
    for r in recs:
        reason, chunk = models.decode(r["value"])
        if reason:
            continue
        for j, e in enumerate(chunk):
            if isinstance(e, dict) and "frame" in e:
                rec = models.us(r["received_at"])
                fb = e.get("frame_bytes")
                want.append({"partition": r["partition"], "offset": r["offset"], "element_index": j,
                             "chunk_size": len(chunk), "stream_id": e.get("stream_id"),
                             "sent_at": models._sent_us(e, rec), "received_at": rec,
                             "frame_bytes": fb if isinstance(fb, int) else len(e["frame"])})
    assert_same(rows(video.all_chunk_frames(spark, tables)), want, ["partition", "offset", "element_index"])
    per_rec = defaultdict(list)
    for w in want:
        per_rec[(w["stream_id"], w["partition"], w["offset"])].append(w)
    by_stream = defaultdict(list)
    for k in per_rec:
        by_stream[k[0]].append(k)
    totals = []
    for sid, keys in by_stream.items():
        chunks = frames_n = 0
        for k in sorted(keys, key=lambda k: (k[1], k[2])):
            chunks += 1
            frames_n += len(per_rec[k])
            for w in per_rec[k]:
                totals.append({"partition": w["partition"], "offset": w["offset"],
                               "element_index": w["element_index"], "stream_id": sid,
                               "total_chunks": chunks, "total_frames": frames_n})
    assert_same(rows(video.running_totals(spark, tables)), totals, ["partition", "offset", "element_index"])


def test_stall_summary(spark, tables, frames):
    stalls = models.stalls(frames)
    want = []
    for sid in {f["stream_id"] for f in frames}:
        closed = [s["gap_ms"] / 1000 for s in stalls if s["stream_id"] == sid and s["stall_end"] is not None]
        want.append({"stream_id": sid, "stalls": len(closed),
                     "open_stall": any(s["stream_id"] == sid and s["stall_end"] is None for s in stalls),
                     "stalled_seconds": sum(closed), "longest_stall_seconds": max(closed) if closed else None})
    assert_same(rows(video.stall_summary(spark, tables)), want, ["stream_id"])


def test_peak_concurrent_viewers(spark, tables, memberships):
    want = []
    for sid in {m["stream_id"] for m in memberships}:
        ms = [m for m in memberships if m["stream_id"] == sid]
        instants = sorted({m["joined_at"] for m in ms} | {m["left_at"] for m in ms if m["left_at"] is not None})
        best = None
        for t in instants:
            n = models.viewers_at(ms, sid, t, True)
            if best is None or n > best[0]:
                best = (n, t)
        want.append({"stream_id": sid, "peak_viewers": best[0], "peak_at": best[1]})
    assert_same(rows(viewers.peak_concurrent_viewers(spark, tables)), want, ["stream_id"])


def test_delivery_volume(spark, tables, frames, memberships):
    acc = defaultdict(lambda: [0, 0, 0])
    for f in frames:
        n = models.viewers_at(memberships, f["stream_id"], f["received_at"], True)
        if n:
            a = acc[(f["stream_id"], f["received_at"] - f["received_at"] % 3_600_000_000)]
            a[0] += n
            a[1] += 1
            a[2] += n * f["frame_bytes"]
    want = [{"stream_id": s, "hour_start": h, "deliveries": a[0], "frames": a[1], "bytes": a[2]}
            for (s, h), a in acc.items()]
    assert_same(rows(video.delivery_volume(spark, tables)), want, ["stream_id", "hour_start"])


def test_viewers_as_of(spark, tables, memberships):
    got = rows(viewers.viewers_as_of(spark, tables))
    want = [{"stream_id": g["stream_id"], "metrics_timestamp": g["metrics_timestamp"],
             "viewers": models.viewers_at(memberships, g["stream_id"], g["metrics_timestamp"], False)} for g in got]
    assert_same(got, want, ["stream_id", "metrics_timestamp"], columns=["viewers"])


def test_current_stream_status(spark, tables):
    sess = models.sessions(load(tables, "control_events"))
    producers = {r["producer_id"] for r in load(tables, "control_events")}
    want = []
    for p in producers:
        open_ = [s for s in sess if s["producer_id"] == p and s["ended_at"] is None]
        want.append({"producer_id": p, "active": bool(open_), "stream_id": open_[0]["stream_id"] if open_ else None,
                     "error": None})
    assert_same(rows(control.current_stream_status(spark, tables)), want, ["producer_id"])


def test_chat_tail_and_activity(spark, tables):
    recs = models.distinct_by(load(tables, "chat_records"), "partition", "offset")
    valid = {(v["partition"], v["offset"]) for v in models.validate_chat(recs) if v["reject_reason"] is None}
    got_rows = rows(chat.chat_writer(spark, tables))
    assert {(r["kafka_partition"], r["kafka_offset"]) for r in got_rows} == valid
    acc = defaultdict(list)
    for r in got_rows:
        acc[(r["stream_id"], r["timestamp"] - r["timestamp"] % 60_000_000)].append(r)
    want = [{"stream_id": s, "minute_start": m, "messages": len(g), "senders": len({x["sender_sid"] for x in g}),
             "empty_messages": sum(x["message_text"] == "" for x in g)} for (s, m), g in acc.items()]
    assert_same(rows(chat.chat_activity(spark, tables)), want, ["stream_id", "minute_start"])
    feed = rows(chat.live_chat_broadcast(spark, tables))
    arrival = {f"{r['partition']}-{r['offset']}": (models.us(r["log_time"]), r["partition"], r["offset"])
               for r in recs}
    per = defaultdict(list)
    for f in feed:
        per[f["stream_id"]].append(f)
    tail = []
    for sid, g in per.items():
        g = sorted(g, key=lambda f: arrival[f["id"]])[-20:]
        tail += [{"stream_id": sid, "position": i + 1, "id": f["id"]} for i, f in enumerate(g)]
    assert_same(rows(chat.chat_tail(spark, tables)), tail, ["stream_id", "position"], columns=["id"])


def test_scorecard_and_anomalies(spark, tables):
    rows_ = rows(metrics.metrics_writer(spark, tables))
    acc = defaultdict(list)
    for r in rows_:
        acc[(r["stream_id"], r["metrics_timestamp"] // 86_400_000_000)].append(r)
    got = {(r["stream_id"], r["day"].toordinal()): r for r in rows(metrics.stream_health_scorecard(spark, tables))}
    epoch = 719163
    for (sid, day), g in acc.items():
        r = got[(sid, day + epoch)]
        frames_n = sum(x["frame_count"] for x in g)
        secs = sum(x["interval_sec"] for x in g)
        assert r["records"] == len(g) and r["total_frames"] == frames_n
        assert math.isclose(r["total_seconds"], secs)
        assert math.isclose(r["slow_share"], sum(x["average_latency_ms"] > 200 for x in g) / len(g))
    assert len(got) == len(acc)
    anomalies = rows(metrics.latency_anomalies(spark, tables))
    for a in anomalies:
        assert a["z"] > 3


def test_chat_engagement(spark, tables, memberships):
    rows_ = rows(chat.chat_writer(spark, tables))
    as_of = max(models.us(e["event_time"]) for e in load(tables, "viewer_events"))
    msgs, hours = defaultdict(int), defaultdict(float)
    for r in rows_:
        msgs[r["stream_id"]] += 1
    for m in memberships:
        end = m["left_at"] if m["left_at"] is not None else as_of
        hours[m["stream_id"]] += (end - m["joined_at"]) / 3.6e9
    want = []
    for sid in set(msgs) | set(hours):
        h = hours.get(sid, 0.0)
        want.append({"stream_id": sid, "messages": msgs.get(sid, 0), "viewer_hours": h,
                     "messages_per_viewer_hour": msgs.get(sid, 0) / h if h else None})
    assert_same(rows(chat.chat_engagement(spark, tables)), want, ["stream_id"], tol=1e-9)


def _within(approx, exact):
    return abs(approx - exact) <= max(0.05 * exact, 2)


def test_approximate_distinct_counts_within_bounds(spark, tables):
    events = [e for e in models.distinct_by(load(tables, "viewer_events"), "seq")
              if e["action"] == "join" and e["stream_id"]]
    exact = defaultdict(set)
    for e in events:
        exact[(e["stream_id"], e["event_time"].date())].add(e["sid"])
    got = {(r["stream_id"], r["day"]): r["approx_viewers"] for r in rows(viewers.approx_distinct_viewers(spark, tables))}
    assert set(got) == set(exact)
    assert all(_within(got[k], len(v)) for k, v in exact.items())
    chat_rows = rows(chat.chat_writer(spark, tables))
    senders = defaultdict(set)
    for r in chat_rows:
        senders[(r["stream_id"], r["timestamp"] - r["timestamp"] % 3_600_000_000)].add(r["sender_sid"])
    got = {(r["stream_id"], r["hour_start"]): r["approx_senders"]
           for r in rows(chat.approx_distinct_chatters(spark, tables))}
    assert set(got) == set(senders)
    assert all(_within(got[k], len(v)) for k, v in senders.items())


def test_approximate_percentiles_within_bounds(spark, tables, frames):
    lat = defaultdict(list)
    for f in frames:
        lat[f["stream_id"]].append(f["latency_ms"])
    for r in rows(video.latency_percentiles_approx(spark, tables)):
        values = sorted(lat[r["stream_id"]])
        assert r["frames"] == len(values)
        for q, col in ((0.5, "p50_ms"), (0.95, "p95_ms"), (0.99, "p99_ms")):
            share = sum(v <= r[col] for v in values) / len(values)
            rank = values[max(0, math.ceil(q * len(values)) - 1)]
            assert q - 0.01 <= share <= q + 0.01 or r[col] == rank
