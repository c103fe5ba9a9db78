"""Event-by-event Python models of the platform's rules, used as test oracles.

Each model walks records one at a time, the way the platform's services
do, and shares no code with the Spark operators.
"""

from __future__ import annotations

import io
import json
import math
import pickle
import pickletools
import statistics
import zlib
from collections import defaultdict

from tests.helpers import us

GLOBAL_OPS = {"GLOBAL", "STACK_GLOBAL", "INST", "OBJ", "REDUCE", "BUILD", "NEWOBJ", "NEWOBJ_EX",
              "EXT1", "EXT2", "EXT4", "PERSID", "BINPERSID"}


def _unpickle_plain(raw: bytes):
    """Load only if the opcode stream names no global; raise otherwise."""
    for op, _, _ in pickletools.genops(io.BytesIO(raw)):
        if op.name in GLOBAL_OPS:
            raise ValueError("global")
    return pickle.loads(raw)


def decode(value):
    if value is None:
        return "null_value", None
    try:
        raw = zlib.decompress(value)
    except zlib.error:
        return "bad_zlib", None
    try:
        chunk = _unpickle_plain(raw)
    except Exception:
        return "bad_pickle", None
    if not isinstance(chunk, list) or len(chunk) == 0:
        return "not_list", None
    return None, chunk


def distinct_by(rows, *cols):
    seen, out = set(), []
    for r in rows:
        k = tuple(r[c] for c in cols)
        if k not in seen:
            seen.add(k)
            out.append(r)
    return out


def _sent_us(e, received):
    t = e.get("timestamp")
    if isinstance(t, (int, float)) and not isinstance(t, bool) and math.isfinite(t):
        return round(t * 1e6)
    return received


def video_frames(records):
    frames, rejects = [], []
    for r in distinct_by(records, "partition", "offset"):
        reason, chunk = decode(r["value"])
        if reason is None:
            e = chunk[0]
            if not isinstance(e, dict):
                reason = "not_dict"
            elif "frame" not in e or "stream_id" not in e:
                reason = "missing_field"
        if reason:
            rejects.append({"partition": r["partition"], "offset": r["offset"], "reason": reason,
                            "log_time": us(r["log_time"])})
            continue
        rec = us(r["received_at"])
        sent = _sent_us(e, rec)
        fb = e.get("frame_bytes")
        if not isinstance(fb, int) or isinstance(fb, bool):
            fb = len(e["frame"])
        frames.append({"partition": r["partition"], "offset": r["offset"], "stream_id": e["stream_id"],
                       "sent_at": sent, "received_at": rec, "latency_ms": (rec - sent) / 1000.0,
                       "frame_bytes": fb, "processing_us": r["processing_us"], "frame": e["frame"]})
    return frames, rejects


def by_stream(frames):
    groups = defaultdict(list)
    for f in frames:
        groups[f["stream_id"]].append(f)
    for g in groups.values():
        g.sort(key=lambda f: (f["received_at"], f["offset"], f["partition"]))
    return groups


def rolling_stddev(frames, n=30):
    out = []
    for g in by_stream(frames).values():
        for i, f in enumerate(g):
            window = [x["latency_ms"] for x in g[max(0, i - n + 1): i + 1]]
            sd = statistics.stdev(window) if len(window) >= 2 else None
            out.append({"partition": f["partition"], "offset": f["offset"], "latency_stddev_ms": sd})
    return out


def trailing_fps(frames):
    out = []
    for g in by_stream(frames).values():
        for i, f in enumerate(g):
            t = f["received_at"]
            n = sum(1 for x in g[: i + 1] if t - 1_000_000 <= x["received_at"] <= t)
            out.append({"partition": f["partition"], "offset": f["offset"], "trailing_fps": n})
    return out


def stalls(frames, threshold_ms=5000.0):
    as_of = max(f["received_at"] for f in frames)
    out = []
    for sid, g in by_stream(frames).items():
        for a, b in zip(g, g[1:]):
            gap = (b["received_at"] - a["received_at"]) / 1000.0
            if gap > threshold_ms:
                out.append({"stream_id": sid, "stall_start": a["received_at"], "stall_end": b["received_at"],
                            "gap_ms": gap})
        last = g[-1]["received_at"]
        if (as_of - last) / 1000.0 > threshold_ms:
            out.append({"stream_id": sid, "stall_start": last, "stall_end": None, "gap_ms": (as_of - last) / 1000.0})
    return out


def presence(events):
    """Memberships from the socket log, walking each session's events in seq order."""
    ev = sorted(distinct_by(events, "seq"), key=lambda e: e["seq"])
    open_ = defaultdict(dict)  # sid -> stream -> membership
    out = []
    for e in ev:
        sid = e["sid"]
        if e["action"] == "join":
            s = e["stream_id"]
            if not s:
                continue
            if s not in open_[sid]:
                m = {"stream_id": s, "sid": sid, "joined_at": us(e["event_time"]), "left_at": None,
                     "join_seq": e["seq"]}
                open_[sid][s] = m
                out.append(m)
        elif e["action"] == "disconnect":
            for m in open_[sid].values():
                m["left_at"] = us(e["event_time"])
            open_[sid] = {}
    return out


def timeline(events):
    ev = sorted(distinct_by(events, "seq"), key=lambda e: e["seq"])
    rooms = defaultdict(set)
    member = defaultdict(set)
    out = []
    for e in ev:
        sid = e["sid"]
        if e["action"] == "join":
            s = e["stream_id"]
            if not s:
                continue
            rooms[s].add(sid)
            member[sid].add(s)
            out.append({"seq": e["seq"], "stream_id": s, "viewer_count": len(rooms[s])})
        elif e["action"] == "disconnect":
            for s in sorted(member[sid]):
                rooms[s].discard(sid)
                out.append({"seq": e["seq"], "stream_id": s, "viewer_count": len(rooms[s])})
            member[sid] = set()
    return out


def viewers_at(memberships, stream, t, start_inclusive):
    n = 0
    for m in memberships:
        if m["stream_id"] != stream:
            continue
        if start_inclusive:
            ok = m["joined_at"] <= t and (m["left_at"] is None or t < m["left_at"])
        else:
            ok = m["joined_at"] < t and (m["left_at"] is None or m["left_at"] >= t)
        n += ok
    return n


def _half_up(x, p):
    return math.floor(x * 10 ** p + 0.5) / 10 ** p


def interval_metrics(frames, memberships, interval=5_000_000):
    """The consumer loop: accumulate frames, emit at ticks with n > 0 past the 0.1 s guard."""
    first_join = {}
    for m in memberships:
        first_join[m["stream_id"]] = min(first_join.get(m["stream_id"], m["joined_at"]), m["joined_at"])
    out = []
    for sid, g in by_stream(frames).items():
        origin = min(g[0]["received_at"], first_join.get(sid, g[0]["received_at"]))
        last_emit = origin
        lat_window: list[float] = []
        acc: list[dict] = []
        i = 0
        tick = (g[0]["received_at"] // interval + 1) * interval
        while i < len(g) or acc:
            while i < len(g) and g[i]["received_at"] < tick:
                acc.append(g[i])
                lat_window = (lat_window + [g[i]["latency_ms"]])[-30:]
                acc[-1] = dict(acc[-1], _sd=statistics.stdev(lat_window) if len(lat_window) >= 2 else None)
                i += 1
            if acc and tick - last_emit > 100_000:
                n = len(acc)
                span = (tick - last_emit) / 1e6
                procs = [a["processing_us"] for a in acc if a["processing_us"] is not None]
                last = acc[-1]
                out.append({
                    "stream_id": sid, "tick": tick, "interval_sec": _half_up(span, 3), "frame_count": n,
                    "processing_fps": _half_up(n / span, 2),
                    "average_latency_ms": _half_up(sum(a["latency_ms"] for a in acc) / n, 2),
                    "average_processing_time_ms": _half_up(sum(procs) / len(procs) / 1000, 3) if procs else None,
                    "average_frame_kbytes": _half_up(sum(a["frame_bytes"] for a in acc) / n / 1024, 2),
                    "viewer_count": viewers_at(memberships, sid, tick, False),
                    "kafka_last_offset": last["offset"], "kafka_partition": last["partition"],
                    "latency_stddev_ms": _half_up(last["_sd"], 2) if last["_sd"] is not None else None})
                acc = []
                last_emit = tick
            if i >= len(g) and not acc:
                break
            tick += interval
    return out


def sessions(events):
    ev = sorted(distinct_by(events, "seq"), key=lambda e: e["seq"])
    active = {}
    out = []
    for e in ev:
        p = e["producer_id"]
        cur = active.get(p)
        if e["action"] == "start":
            if cur is None:
                cur = {"producer_id": p, "started_seq": e["seq"], "stream_id": e["stream_id"],
                       "started_at": us(e["event_time"]), "ended_at": None, "end_action": None, "error": None,
                       "refused_starts": 0}
                active[p] = cur
                out.append(cur)
            else:
                cur["refused_starts"] += 1
        elif cur is not None:
            cur["ended_at"] = us(e["event_time"])
            cur["end_action"] = e["action"]
            cur["error"] = "Stream ended unexpectedly" if e["action"] == "fail" else None
            active[p] = None
    return out


def validate_chat(records):
    out = []
    for r in distinct_by(records, "partition", "offset"):
        v = r["value"]
        reason = None
        if v is None or len(v) == 0:
            reason = "empty"
        else:
            try:
                s = v.decode("utf-8")
            except UnicodeDecodeError:
                reason = "bad_utf8"
            else:
                try:
                    d = json.loads(s)
                except ValueError:
                    reason = "bad_json"
                else:
                    if not isinstance(d, dict) or not d.get("stream_id"):
                        reason = "no_stream_id"
                    elif not all(k in d for k in ("sender", "text", "timestamp")):
                        reason = "missing_field"
                    elif not str(d["stream_id"]).strip():
                        reason = "blank_stream_id"
                    else:
                        t = d["timestamp"]
                        ok = isinstance(t, (int, float)) and not isinstance(t, bool)
                        if isinstance(t, str):
                            try:
                                float(t)
                                ok = t.strip().lower() not in ("nan", "inf", "-inf", "+inf", "infinity",
                                                               "-infinity", "+infinity", "+nan", "-nan")
                            except ValueError:
                                ok = False
                        if not ok:
                            reason = "bad_timestamp"
        out.append({"partition": r["partition"], "offset": r["offset"], "reject_reason": reason})
    return out


def late_metrics(parsed):
    rows = sorted([p for p in parsed if p["event_time"] is not None],
                  key=lambda p: (p["log_time"], p["partition"], p["offset"]))
    out = []
    for r in rows:
        earlier = [p["event_time"] for p in rows if p["log_time"] < r["log_time"]]
        if not earlier:
            continue
        bound = max(earlier) - 10_000_000
        if r["event_time"] < bound:
            f = r["event_time"] - r["event_time"] % 10_000_000
            missed = sum(1 for k in (1, 2, 3) if f + k * 10_000_000 <= bound)
            out.append({"partition": r["partition"], "offset": r["offset"],
                        "behind_ms": (bound + 10_000_000 - r["event_time"]) / 1000.0, "windows_missed": missed})
    return out
