"""Producer and data-quality jobs over a folder of tables: each takes ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vidpulse.operators import chat as ch
from vidpulse.operators import control as ct
from vidpulse.operators import frames as fr
from vidpulse.operators import metrics as mt
from vidpulse.operators import quality as qa
from vidpulse.session import materialize
from vidpulse.sources.tables import read_table


def _control(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "control_events")


def broadcast_control(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Broadcast sessions folded from producer start, stop and fail requests."""
    return ct.broadcast_sessions(_control(spark, tables_dir))


def current_stream_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each producer's status at the end of the control log."""
    ev = _control(spark, tables_dir)
    return ct.current_stream_status(ev, materialize(ct.broadcast_sessions(ev)))


def stream_uptime(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions, failures, open sessions, broadcast time and refused starts per producer and stream."""
    return ct.stream_uptime(broadcast_control(spark, tables_dir))


def concurrent_streams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Producers broadcasting at the start of every minute of the log."""
    ev = _control(spark, tables_dir)
    return ct.concurrent_streams(ev, materialize(ct.broadcast_sessions(ev)))


def offset_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing offsets in every partition of the three record logs."""
    return qa.offset_gap_report({
        "video": read_table(spark, tables_dir, "video_records"),
        "metrics": read_table(spark, tables_dir, "metric_records"),
        "chat": read_table(spark, tables_dir, "chat_records"),
    })


def retry_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Producer retries per stream in the video log."""
    return qa.retry_duplicate_report(read_table(spark, tables_dir, "video_records"))


def reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected records per source, reason and hour across the three logs."""
    return qa.reject_summary({
        "video": fr.video_rejects(read_table(spark, tables_dir, "video_records")),
        "metrics": mt.metric_rejects(mt.validated_metrics(read_table(spark, tables_dir, "metric_records"))),
        "chat": ch.chat_rejects(ch.validated_chat(read_table(spark, tables_dir, "chat_records"))),
    })
