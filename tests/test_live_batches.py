"""Live jobs read in several micro-batches, with one log ahead of the other, equal their batch forms."""

import os
import pickle
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.helpers import assert_same, rows
from vidpulse.operators import frames as fr
from vidpulse.operators import metrics as mt
from vidpulse.plans import metrics as metric_reports
from vidpulse.session import work_dir
from vidpulse.sources.tables import read_table
from vidpulse.streaming import live


def _in_files(tables_dir, name, time, folder, parts, first=0):
    """A table in files by time, added to ``folder`` from number ``first`` on."""
    os.makedirs(folder, exist_ok=True)
    table = pq.read_table(os.path.join(tables_dir, f"{name}.parquet")).sort_by(time)
    for i in range(first, parts):
        start, end = (n * table.num_rows // parts for n in (i, i + 1))
        pq.write_table(table.slice(start, end - start), os.path.join(folder, f"part-{i}.parquet"))
        os.utime(os.path.join(folder, f"part-{i}.parquet"), (1_000_000 + i, 1_000_000 + i))


def test_intervals_and_health_with_the_viewer_log_ahead(spark, sf01):
    base = work_dir(spark, "uneven-logs")
    _in_files(sf01, "viewer_events", "event_time", f"{base}/viewers", 1)
    _in_files(sf01, "video_records", "received_at", f"{base}/video", 4)
    live.run_live_video_health(spark, f"{base}/video", f"{base}/viewers", base, close=True, files_per_trigger=1)
    want = metric_reports.interval_metrics_publish(spark, sf01).persist()
    assert_same(rows(live.read_batches(spark, f"{base}/intervals", live.INTERVAL_SCHEMA).drop("_batch")), rows(want), ["stream_id", "tick"])
    health = mt.sliding_health_agg(want.withColumnRenamed("tick", "event_time"), "30 seconds", "10 seconds", [])
    health = health.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), "*").drop("window")
    got = live.latest_versions(spark, f"{base}/health", live.VIDEO_HEALTH_SCHEMA, ["window_start", "stream_id"])
    assert_same(rows(got), rows(health), ["window_start", "stream_id"])
    assert len(os.listdir(f"{base}/checkpoint-intervals/commits")) > 8


def test_stalls_in_several_batches(spark, sf01):
    base = work_dir(spark, "stall-batches")
    _in_files(sf01, "video_records", "received_at", f"{base}/in", 4)
    live.run_stall_alerts(spark, f"{base}/in", base, close=True, files_per_trigger=1)
    got = rows(live.latest_versions(spark, f"{base}/alerts", live.ALERT_SCHEMA, ["stream_id", "stall_start"]))
    want = [{"stream_id": s["stream_id"], "stall_start": s["stall_start"], "cleared_at": s["stall_end"], "alert_at": s["stall_start"] + 5_000_000}
            for s in rows(fr.stream_stalls(fr.ingest_frames(read_table(spark, sf01, "video_records"))))]
    assert_same(got, want, ["stream_id", "stall_start"])


def test_late_frames_raise_no_false_alert(spark):
    """Made-up frames: those of stream a at 4.5 s arrive after one of stream b at 8 s."""
    base = work_dir(spark, "late-frames")
    os.makedirs(f"{base}/in")
    for i, (stream, seconds) in enumerate([("a", 0.0), ("b", 8.0), ("a", 4.5), ("a", 9.0), ("b", 9.5)]):
        value = zlib.compress(pickle.dumps([{"frame": b"x", "timestamp": 1.0, "stream_id": stream, "frame_bytes": 1}]))
        at = pa.array([1_000_000_000 + int(seconds * 1e6)], pa.timestamp("us", tz="UTC"))
        pq.write_table(pa.table({"partition": pa.array([0], pa.int32()), "offset": [i], "key": [stream.encode()], "value": [value],
                                 "log_time": at, "received_at": at, "processing_us": pa.array([None], pa.int64())}), f"{base}/in/{i}.parquet")
        live.run_stall_alerts(spark, f"{base}/in", base)
    live.run_stall_alerts(spark, f"{base}/in", base, close=True)
    assert rows(live.read_batches(spark, f"{base}/alerts", live.ALERT_SCHEMA)) == []
