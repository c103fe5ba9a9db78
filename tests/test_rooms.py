"""Live chat deliveries and the operators' report equal what the whole tables give, however the logs are read."""

import os
from collections import defaultdict

import pytest

from tests.helpers import assert_same, load, rows, us
from tests.test_live_batches import _in_files
from tests.test_writers import _drop_last_commit
from vidpulse.operators import chat as ch
from vidpulse.operators import frames as fr
from vidpulse.operators import viewers as vw
from vidpulse.session import work_dir
from vidpulse.sources.tables import read_table
from vidpulse.streaming import live, rooms

MINUTE = 60_000_000


def presence_rows(spark, tables_dir):
    return rows(vw.viewer_presence(read_table(spark, tables_dir, "viewer_events")))


def messages_of(spark, tables_dir):
    return rows(ch.live_chat_broadcast(read_table(spark, tables_dir, "chat_records"), with_arrival=True))


def expected_deliveries(spark, tables_dir):
    inside = defaultdict(list)
    for p in presence_rows(spark, tables_dir):
        inside[p["stream_id"]].append(p)
    return [{"id": m["id"], "sid": p["sid"], "stream_id": m["stream_id"], "sender": m["sender"], "text": m["text"], "arrived_at": m["log_time"]}
            for m in messages_of(spark, tables_dir) for p in inside[m["stream_id"]]
            if p["joined_at"] <= m["log_time"] and (p["left_at"] is None or m["log_time"] < p["left_at"])]


@pytest.mark.parametrize("ahead", ["chat", "viewers"])
def test_deliveries_in_pieces(spark, sf01, ahead):
    """One log is read to its end before the other begins; then a stop after a lost commit, and the rest."""
    base = work_dir(spark, "deliveries")
    chat, viewers = f"{base}/in-chat", f"{base}/in-viewers"
    parts = {"chat": 3, "viewers": 3} | {ahead: 1}
    os.makedirs(chat), os.makedirs(viewers)
    run = lambda **more: rooms.run_chat_deliveries(spark, chat, viewers, base, files_per_trigger=1, **more)
    order = [("chat", "chat_records", "log_time", chat), ("viewers", "viewer_events", "seq", viewers)]
    for name, table, time, folder in sorted(order, key=lambda o: o[0] != ahead):
        _in_files(sf01, table, time, folder, parts[name])
        run()
        _drop_last_commit(f"{base}/checkpoint-deliveries")
    run(close=True)
    got = rows(live.read_batches(spark, f"{base}/deliveries", rooms.DELIVERIES).drop("_batch"))
    assert_same(got, expected_deliveries(spark, sf01), ["id", "sid"])


def test_message_far_behind_reaches_those_present_then(spark, sf01):
    base = work_dir(spark, "late-message")
    _in_files(sf01, "viewer_events", "seq", f"{base}/in-viewers", 1)
    _in_files(sf01, "chat_records", "log_time", f"{base}/in-chat", 2, first=1)
    rooms.run_chat_deliveries(spark, f"{base}/in-chat", f"{base}/in-viewers", base)
    _in_files(sf01, "chat_records", "log_time", f"{base}/in-chat", 2)
    rooms.run_chat_deliveries(spark, f"{base}/in-chat", f"{base}/in-viewers", base, close=True)
    got = rows(live.read_batches(spark, f"{base}/deliveries", rooms.DELIVERIES).drop("_batch"))
    assert_same(got, expected_deliveries(spark, sf01), ["id", "sid"])


def expected_report(spark, tables_dir):
    cells = defaultdict(lambda: [[], 0, 0])
    for f in rows(fr.ingest_frames(read_table(spark, tables_dir, "video_records"))):
        cells[f["received_at"] // MINUTE, f["stream_id"]][0].append(f["latency_ms"])
    for m in messages_of(spark, tables_dir):
        cells[m["log_time"] // MINUTE, m["stream_id"]][1] += 1
    times = [us(r[c]) for t, c in (("video_records", "received_at"), ("chat_records", "log_time"), ("viewer_events", "event_time")) for r in load(tables_dir, t)]
    for p in presence_rows(spark, tables_dir):
        for minute in range(p["joined_at"] // MINUTE, max(times) // MINUTE + 1):
            if p["left_at"] is not None and p["left_at"] < (minute + 1) * MINUTE:
                break
            cells[minute, p["stream_id"]][2] += 1
    return [{"minute_start": minute * MINUTE, "stream_id": stream, "frames": len(latencies), "messages": messages, "viewers": viewers,
             "avg_latency_ms": sum(latencies) / len(latencies) if latencies else None} for (minute, stream), (latencies, messages, viewers) in cells.items()]


def test_report_in_pieces(spark, sf01, capfd):
    base = work_dir(spark, "report")
    tables = {"video": ("video_records", "received_at"), "viewers": ("viewer_events", "seq"), "chat": ("chat_records", "log_time")}
    run = lambda: rooms.run_stream_report(spark, f"{base}/in-video", f"{base}/in-viewers", f"{base}/in-chat", base, files_per_trigger=1)
    for name, parts in (("video", 2), ("viewers", 3), ("chat", 1)):
        for other in tables:
            os.makedirs(f"{base}/in-{other}", exist_ok=True)
        _in_files(sf01, *tables[name], f"{base}/in-{name}", parts)
        run()
        _drop_last_commit(f"{base}/checkpoint-report")
    run()
    assert_same(rows(rooms.read_stream_report(spark, base)), expected_report(spark, sf01), ["minute_start", "stream_id"], tol=1e-6)
    assert "minute_start" in capfd.readouterr().out


def test_resumed_ingest_after_batches_without_rejects_or_frames(spark, sf01):
    """First come usable records alone, then rejected ones alone, then the whole log."""
    base = work_dir(spark, "one-sided-ingest")
    records = read_table(spark, sf01, "video_records")
    rejected = fr.video_rejects(records).select("partition", "offset").persist()
    keys = ["partition", "offset"]
    args = (f"{base}/in", f"{base}/frames", f"{base}/quarantine", f"{base}/checkpoint")
    for piece in (records.join(rejected, keys, "left_anti").limit(50), records.join(rejected, keys, "left_semi"), records):
        piece.select(records.columns).write.mode("append").parquet(f"{base}/in")
        live.run_video_ingest(spark, *args)
    stored = spark.read.parquet(f"{base}/frames")
    assert stored.count() == stored.select(*keys).distinct().count() == fr.ingest_frames(records).count()
    assert spark.read.parquet(f"{base}/quarantine").count() == rejected.count()
