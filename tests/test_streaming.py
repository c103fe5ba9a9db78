import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.helpers import assert_same, rows
from vidpulse.operators import frames as fr
from vidpulse.operators import metrics as mt
from vidpulse.operators import viewers as vw
from vidpulse.session import work_dir
from vidpulse.sources.tables import read_table
from vidpulse.streaming import live


def _split(src: str, out_dir: str, parts: int) -> list[str]:
    """Copy a table into ``parts`` files ordered by append time, one per replayed batch."""
    table = pq.read_table(src).sort_by("log_time")
    n = table.num_rows
    paths = []
    for i in range(parts):
        piece = table.slice(i * n // parts, (i + 1) * n // parts - i * n // parts)
        path = os.path.join(out_dir, f"part-{i:03d}.parquet")
        pq.write_table(piece, path)
        paths.append(path)
    return paths


@pytest.mark.parametrize("tables", ["sf01", "odd_dir"])
def test_live_health_equals_batch(spark, request, tables):
    d = request.getfixturevalue(tables)
    got = rows(live.live_stream_health(spark, d))
    want = rows(mt.sliding_stream_health(mt.parse_metrics(read_table(spark, d, "metric_records"))))
    assert_same(got, want, ["window_start", "stream_id"], columns=list(want[0].keys()))


@pytest.mark.parametrize("tables", ["sf01", "odd_dir"])
def test_live_viewer_counts_equal_timeline(spark, request, tables):
    d = request.getfixturevalue(tables)
    got = rows(live.live_viewer_counts(spark, d))
    want = rows(vw.viewer_count_timeline(read_table(spark, d, "viewer_events")))
    assert_same(got, want, ["seq", "stream_id"])


@pytest.mark.parametrize("tables", ["sf01", "odd_dir"])
def test_live_stall_alerts_equal_stalls(spark, request, tables):
    d = request.getfixturevalue(tables)
    got = rows(live.live_stall_alerts(spark, d))
    stalls = rows(fr.stream_stalls(fr.ingest_frames(read_table(spark, d, "video_records"))))
    want = [{"stream_id": s["stream_id"], "stall_start": s["stall_start"], "cleared_at": s["stall_end"],
             "alert_at": s["stall_start"] + 5_000_000} for s in stalls]
    assert_same(got, want, ["stream_id", "stall_start"])


@pytest.mark.parametrize("tables", ["sf01", "odd_dir"])
def test_live_intervals_equal_batch(spark, request, tables):
    d = request.getfixturevalue(tables)
    got = rows(live.live_interval_metrics(spark, d))
    from vidpulse.plans import metrics as pm

    want = rows(pm.interval_metrics_publish(spark, d))
    assert_same(got, want, ["stream_id", "tick"])


def test_ingest_resumes_without_loss_or_repeats(spark, sf01):
    base = work_dir(spark, "resume-test")
    src = os.path.join(base, "in")
    os.makedirs(src)
    files = _split(os.path.join(sf01, "video_records.parquet"), base, 4)
    frames_path, quarantine, ck = f"{base}/frames", f"{base}/quarantine", f"{base}/ck"
    # First run sees two files, one per batch.
    for f in files[:2]:
        os.link(f, os.path.join(src, os.path.basename(f)))
    live.run_video_ingest(spark, src, frames_path, quarantine, ck, files_per_trigger=1)
    # Forget the last commit, as if the job died after writing it: the batch runs again on restart.
    commits = sorted(os.listdir(os.path.join(ck, "commits")), key=lambda x: (len(x), x))
    last = [c for c in commits if c.isdigit()][-1]
    for name in (last, f".{last}.crc"):
        if os.path.exists(os.path.join(ck, "commits", name)):
            os.remove(os.path.join(ck, "commits", name))
    for f in files[2:]:
        os.link(f, os.path.join(src, os.path.basename(f)))
    live.run_video_ingest(spark, src, frames_path, quarantine, ck, files_per_trigger=1)
    got = spark.read.parquet(frames_path)
    assert got.groupBy("partition", "offset").count().filter("count > 1").count() == 0
    want = fr.ingest_frames(read_table(spark, sf01, "video_records"), with_frame=True)
    assert got.count() == want.count()
    q = spark.read.parquet(quarantine)
    assert q.count() == fr.video_rejects(read_table(spark, sf01, "video_records")).count()
    assert q.groupBy("partition", "offset").count().filter("count > 1").count() == 0


def test_live_intervals_publish_keyed_json(spark, sf01):
    import json as js

    base = work_dir(spark, "live-publish")
    live.run_live_intervals(spark, live.table_glob(sf01, "video_records"), live.table_glob(sf01, "viewer_events"),
                            base, close=True, trigger={"availableNow": True}, publish_path=f"{base}/published")
    pub = spark.read.parquet(f"{base}/published").collect()
    recs = live.read_batches(spark, f"{base}/intervals", live.INTERVAL_SCHEMA).count()
    assert len(pub) == recs > 0
    body = js.loads(pub[0]["value"])
    assert pub[0]["key"].decode() == body["stream_id"] and "latency_stddev_ms" in body and "timestamp" in body


@pytest.mark.parametrize("tables", ["sf01", "odd_dir"])
def test_live_chat_equals_batch(spark, request, tables):
    from vidpulse.operators import chat as ch

    d = request.getfixturevalue(tables)
    got = rows(live.live_chat_broadcast(spark, d))
    want = rows(ch.live_chat_broadcast(read_table(spark, d, "chat_records")))
    assert_same(got, want, ["id"])


def test_ingest_drops_copies_arriving_in_later_batches(spark, sf01):
    base = work_dir(spark, "resume-copies")
    src = os.path.join(base, "in")
    os.makedirs(src)
    table = pq.read_table(os.path.join(sf01, "video_records.parquet"))
    half = table.num_rows // 2
    pq.write_table(table.slice(0, half), os.path.join(src, "part-000.parquet"))
    # The second file repeats the first one's last 50 records before its own.
    pq.write_table(pa.concat_tables([table.slice(half - 50, 50), table.slice(half)]),
                   os.path.join(src, "part-001.parquet"))
    frames_path, quarantine, ck = f"{base}/frames", f"{base}/quarantine", f"{base}/ck"
    live.run_video_ingest(spark, src, frames_path, quarantine, ck, files_per_trigger=1)
    got = spark.read.parquet(frames_path)
    assert got.groupBy("partition", "offset").count().filter("count > 1").count() == 0
    assert got.count() == fr.ingest_frames(read_table(spark, sf01, "video_records")).count()


def test_live_viewer_counts_with_processing_time_triggers(spark, sf01):
    import time

    base = work_dir(spark, "live-viewers-continuous")
    want = vw.viewer_count_timeline(read_table(spark, sf01, "viewer_events"))
    expected = want.count()
    live.run_live_viewer_counts(spark, live.table_glob(sf01, "viewer_events"), base,
                                trigger={"processingTime": "1 second"})
    try:
        deadline = time.time() + 120
        while time.time() < deadline:
            if live.read_batches(spark, f"{base}/counts", live.COUNT_SCHEMA).count() >= expected:
                break
            time.sleep(2)
    finally:
        for q in spark.streams.active:
            q.stop()
    got = rows(live.read_batches(spark, f"{base}/counts", live.COUNT_SCHEMA).drop("_batch"))
    assert_same(got, rows(want), ["seq", "stream_id"])


@pytest.mark.parametrize("tables", ["sf01", "odd_dir"])
def test_live_throughput_equals_batch(spark, request, tables):
    d = request.getfixturevalue(tables)
    got = rows(live.live_frame_throughput(spark, d))
    want = rows(fr.frame_throughput(fr.ingest_frames(read_table(spark, d, "video_records"))))
    assert_same(got, want, ["stream_id", "period_start"])


@pytest.mark.parametrize("tables", ["sf01", "odd_dir"])
def test_live_presence_equals_batch(spark, request, tables):
    d = request.getfixturevalue(tables)
    got = rows(live.live_viewer_presence(spark, d))
    want = rows(vw.viewer_presence(read_table(spark, d, "viewer_events")))
    assert_same(got, want, ["stream_id", "sid", "join_seq"])
