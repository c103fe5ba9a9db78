"""Small reports checked against loops over the tables' rows."""

import json
import math
from collections import Counter, defaultdict

import pytest

from tests import models
from tests.helpers import assert_same, load, rows, us
from vidpulse.plans import chat, control, metrics, video, viewers

HOUR = 3_600_000_000


@pytest.fixture(scope="module", params=["sf01", "odd_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


def _grouped(items, *keys):
    groups = defaultdict(list)
    for item in items:
        groups[tuple(item[k] for k in keys)].append(item)
    return groups


def _mean(values):
    known = [v for v in values if v is not None]
    return sum(known) / len(known) if known else None


def _log_times(tables, name):
    return {(r["partition"], r["offset"]): us(r["log_time"]) for r in load(tables, name)}


def test_frame_sizes_and_clocks(spark, tables):
    frames = models.video_frames(load(tables, "video_records"))[0]
    sizes, clocks = defaultdict(list), []
    for f in frames:
        low = 1 << (f["frame_bytes"].bit_length() - 1) if f["frame_bytes"] >= 1 else 0
        sizes[f["stream_id"], low].append(f["frame_bytes"])
    for (stream,), group in _grouped(frames, "stream_id").items():
        late = [f["latency_ms"] for f in group]
        negative = sum(x < 0 for x in late)
        clocks.append({"stream_id": stream, "frames": len(late), "negative_frames": negative,
                       "late_frames": sum(x > 10_000 for x in late), "min_latency_ms": min(late),
                       "max_latency_ms": max(late), "negative_share": negative / len(late)})
    want = [{"stream_id": s, "bucket_low": low, "frames": len(g), "total_bytes": sum(g)} for (s, low), g in sizes.items()]
    assert_same(rows(video.frame_size_histogram(spark, tables)), want, ["stream_id", "bucket_low"])
    assert_same(rows(video.clock_skew_report(spark, tables)), clocks, ["stream_id"])


def test_writer_counts_and_rejects(spark, tables):
    judged = [("metrics", "metric_records", rows(metrics.validate_metrics(spark, tables))),
              ("chat", "chat_records", models.validate_chat(load(tables, "chat_records")))]
    minutes, rejects = defaultdict(Counter), Counter()
    for source, log, records in judged:
        at = _log_times(tables, log)
        for r in records:
            t, reason = at[r["partition"], r["offset"]], r["reject_reason"]
            minutes[source, t - t % 60_000_000]["errors" if reason else "processed"] += 1
            if reason:
                rejects[source, reason, t - t % HOUR] += 1
    at = _log_times(tables, "video_records")
    for r in models.video_frames(load(tables, "video_records"))[1]:
        t = at[r["partition"], r["offset"]]
        rejects["video", r["reason"], t - t % HOUR] += 1
    want = [{"source": s, "window_start": w, "processed": c["processed"], "errors": c["errors"]} for (s, w), c in minutes.items()]
    assert_same(rows(metrics.ingest_stats(spark, tables)), want, ["source", "window_start"])
    want = [{"source": s, "reason": why, "hour_start": h, "rejects": n} for (s, why, h), n in rejects.items()]
    assert_same(rows(control.reject_summary(spark, tables)), want, ["source", "reason", "hour_start"])


def test_replayed_chat(spark, tables):
    want = []
    for r in models.distinct_by(load(tables, "chat_records"), "partition", "offset"):
        try:
            found = json.loads((r["value"] or b"").decode())
        except ValueError:
            found = None
        is_object = isinstance(found, dict)
        found = found if is_object else {}
        number = found.get("timestamp")
        number = float(number) if isinstance(number, (int, float)) and not isinstance(number, bool) else None
        want.append({"partition": r["partition"], "offset": r["offset"], "log_time": r["log_time"], "is_json": is_object,
                     "timestamp": number,
                     **{k: found.get(k) if isinstance(found.get(k), str) else None for k in ("stream_id", "sender", "text")}})
    assert_same(rows(chat.replay_chat_log(spark, tables)), want, ["partition", "offset"])


def test_submissions_without_streams(spark, tables):
    want = []
    for r in load(tables, "chat_submissions"):
        text = (r["message"] or "").strip()
        if text:
            at = us(r["submitted_at"]) / 1e6
            want.append((r["sid"], text, at))
    got = rows(chat.legacy_chat_records(spark, tables))
    assert Counter((r["sender"], r["text"], r["timestamp"]) for r in got) == Counter(want)
    for r in got:
        sid, at = r["id"].rsplit("_", 1)
        assert sid == r["sender"] and math.isclose(float(at), r["timestamp"], abs_tol=1e-6)


def test_stored_metrics_by_hour_and_gaps(spark, tables):
    stored = load(tables, "stream_metrics")
    hours = _grouped([dict(r, hour=r["metrics_timestamp"].strftime("%Y-%m-%d %H")) for r in stored], "hour", "stream_id")
    want = [{"hour": h, "stream_id": s, "hourly_avg_fps": _mean(r["processing_fps"] for r in g),
             "hourly_max_viewers": max((r["viewer_count"] for r in g if r["viewer_count"] is not None), default=None),
             "hourly_avg_latency": _mean(r["average_latency_ms"] for r in g)} for (h, s), g in hours.items()]
    got = rows(metrics.hourly_summary(spark, tables))
    assert_same(got, want, ["hour", "stream_id"])
    order = [(r["hour"], r["stream_id"] or "") for r in got]
    assert order == sorted(order)
    gaps = []
    for (stream,), group in _grouped(stored, "stream_id").items():
        times = sorted({us(r["metrics_timestamp"]) for r in group})
        gaps += [{"stream_id": stream, "gap_start": a, "gap_end": b, "gap_seconds": (b - a) / 1e6}
                 for a, b in zip(times, times[1:]) if b - a > 15_000_000]
    assert_same(rows(metrics.metrics_gap_report(spark, tables)), gaps, ["stream_id", "gap_start"])


def test_stored_chat_once_and_its_senders(spark, tables):
    kept, seen = [], set()
    for r in sorted(load(tables, "chat_messages"), key=lambda r: r["id"]):
        place = (r["kafka_partition"], r["kafka_offset"])
        if None in place or place not in seen:
            kept.append(r)
        seen.add(place)
    assert_same(rows(chat.chat_store_dedup(spark, tables)), kept, ["id"])
    want = []
    for (stream,), group in _grouped(kept, "stream_id").items():
        counts = Counter(r["sender_sid"] for r in group)
        best = sorted(counts.items(), key=lambda c: (-c[1], c[0] or ""))[:10]
        want += [{"stream_id": stream, "rank": i, "sender_sid": s, "messages": n} for i, (s, n) in enumerate(best, 1)]
    assert_same(rows(chat.chat_top_senders(spark, tables)), want, ["stream_id", "rank"])


def test_audience_now_and_watch_time(spark, tables):
    now, watched = [], []
    for (stream,), group in _grouped(models.presence(load(tables, "viewer_events")), "stream_id").items():
        spans = [m["left_at"] - m["joined_at"] for m in group if m["left_at"] is not None]
        still = {m["sid"] for m in group if m["left_at"] is None}
        now.append({"stream_id": stream, "viewers": len(still)})
        watched.append({"stream_id": stream, "sessions": len({m["sid"] for m in group}), "memberships": len(group),
                        "open_memberships": len(group) - len(spans), "watch_seconds": sum(spans) / 1e6 if spans else None})
    assert_same(rows(viewers.current_viewers(spark, tables)), now, ["stream_id"])
    assert_same(rows(viewers.watch_time(spark, tables)), watched, ["stream_id"])


def test_stream_uptime(spark, tables):
    want = []
    for (producer, stream), group in _grouped(models.sessions(load(tables, "control_events")), "producer_id", "stream_id").items():
        ended = [s["ended_at"] - s["started_at"] for s in group if s["ended_at"] is not None]
        want.append({"producer_id": producer, "stream_id": stream, "sessions": len(group),
                     "failures": sum(s["end_action"] == "fail" for s in group), "open_sessions": len(group) - len(ended),
                     "refused_starts": sum(s["refused_starts"] for s in group), "broadcast_seconds": sum(ended) / 1e6})
    got = rows(control.stream_uptime(spark, tables))
    assert_same([dict(r, broadcast_seconds=r["broadcast_seconds"] or 0.0) for r in got], want, ["producer_id", "stream_id"])


def test_missing_offsets_and_retries(spark, tables):
    gaps = []
    for source, log in (("video", "video_records"), ("metrics", "metric_records"), ("chat", "chat_records")):
        for (partition,), group in _grouped(load(tables, log), "partition").items():
            offsets = sorted({r["offset"] for r in group})
            gaps += [{"source": source, "partition": partition, "after_offset": a, "next_offset": b, "missing": b - a - 1}
                     for a, b in zip(offsets, offsets[1:]) if b - a > 1]
    assert_same(rows(control.offset_gap_report(spark, tables)), gaps, ["source", "partition", "after_offset"])
    per, seen = defaultdict(lambda: [0, 0, 0]), set()
    records = models.distinct_by(load(tables, "video_records"), "partition", "offset")
    for r in sorted(records, key=lambda r: (r["partition"], r["offset"])):
        content = (r["partition"], r["key"], r["value"])
        counts = per[r["key"].decode() if r["key"] is not None else None]
        counts[0] += 1
        if content in seen:
            counts[1] += 1
            counts[2] += len(r["value"] or b"")
        seen.add(content)
    want = [{"stream_id": s, "records": n, "retried": again, "retried_bytes": size} for s, (n, again, size) in per.items()]
    assert_same(rows(control.retry_duplicate_report(spark, tables)), want, ["stream_id"])


def test_summary_of_fresh_intervals(spark, tables):
    frames = models.video_frames(load(tables, "video_records"))[0]
    published = models.interval_metrics(frames, models.presence(load(tables, "viewer_events")))
    want = [{"stream_id": s, "overall_avg_fps": _mean(r["processing_fps"] for r in g),
             "overall_max_viewers": max(r["viewer_count"] for r in g),
             "overall_avg_latency": _mean(r["average_latency_ms"] for r in g),
             "total_frames_recorded": sum(r["frame_count"] for r in g)}
            for (s,), g in _grouped(published, "stream_id").items()]
    assert_same(rows(metrics.interval_metrics_summary(spark, tables)), want, ["stream_id"])
