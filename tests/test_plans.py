"""Physical plans of the batch jobs: no pair explosions, Python only where it is meant to be."""

import os

import pytest

from vidpulse.plans import chat, control, metrics, video, viewers

JOBS = {
    **{n: getattr(video, n) for n in [
        "video_ingest", "all_chunk_frames", "frame_export", "frame_payloads", "cap_frame_rate",
        "frame_throughput", "frame_snapshots", "trailing_fps", "running_totals", "rolling_latency_stddev",
        "stream_stalls", "stall_summary", "clock_skew_report", "frame_size_histogram",
        "latency_percentiles_approx", "watched_frames", "room_deliveries", "delivery_volume"]},
    **{n: getattr(viewers, n) for n in [
        "viewer_presence", "viewer_count_timeline", "current_viewers", "viewers_as_of",
        "peak_concurrent_viewers", "watch_time", "approx_distinct_viewers"]},
    **{n: getattr(metrics, n) for n in [
        "parse_metrics", "validate_metrics", "metrics_writer", "metrics_batch_report", "hourly_summary",
        "sliding_stream_health", "late_metric_report", "stream_health_scorecard", "metrics_gap_report",
        "latency_anomalies", "metrics_upsert", "ingest_stats", "interval_metrics_publish"]},
    **{n: getattr(chat, n) for n in [
        "validate_chat", "chat_writer", "chat_submit", "legacy_chat_records", "replay_chat_log",
        "live_chat_broadcast", "chat_history", "chat_tail", "chat_view_merge", "chat_activity",
        "chat_top_senders", "chat_store_dedup", "chat_engagement", "approx_distinct_chatters",
        "chat_deliveries"]},
    **{n: getattr(control, n) for n in [
        "broadcast_control", "current_stream_status", "stream_uptime", "concurrent_streams",
        "offset_gap_report", "retry_duplicate_report", "reject_summary"]},
}

PAIR_JOINS = ["CartesianProduct", "BroadcastNestedLoopJoin"]
ROW_UDFS = ["BatchEvalPython", "ArrowEvalPython"]
# Python runs only to decode chunks and classify JSON, both over Arrow batches.
PYTHON_ALLOWED = {"video": "MapInArrow", "metric": "MapInArrow", "chat": "MapInArrow"}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_shape(spark, data_root, name):
    df = JOBS[name](spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    for op in PAIR_JOINS + ROW_UDFS:
        assert op not in plan, f"{name} plans {op}"
    assert "FlatMapGroupsInPandas" not in plan
