"""Metrics jobs over a folder of tables: each takes ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vidpulse.operators import chat as ch
from vidpulse.operators import frames as fr
from vidpulse.operators import intervals as iv
from vidpulse.operators import metrics as mt
from vidpulse.operators import viewers as vw
from vidpulse.session import materialize
from vidpulse.sources.tables import read_table


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "metric_records")


def _stored(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "stream_metrics")


def metric_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid metric records under their stored names, one per natural key."""
    return mt.metric_rows(mt.validated_metrics(_records(spark, tables_dir)))


def parse_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The metrics topic read leniently into typed nullable fields plus event time."""
    return mt.parse_metrics(_records(spark, tables_dir))


def validate_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct metric record with the first writer rule it breaks, or null."""
    return mt.validate_metrics(_records(spark, tables_dir))


def metrics_writer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid metric records, one per natural key, as the writer stores them."""
    return metric_rows(spark, tables_dir)


def metrics_batch_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-stream overall averages, peak viewers and frame totals of the stored table."""
    return mt.stream_summary(_stored(spark, tables_dir))


def hourly_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour and stream: mean frame rate, peak viewers and mean latency of the stored table."""
    return mt.hourly_summary(_stored(spark, tables_dir))


def sliding_stream_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-stream health over 30-second windows sliding every 10 seconds."""
    return mt.sliding_stream_health(parse_metrics(spark, tables_dir))


def late_metric_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metric records behind the 10-second lateness bound and the windows they miss."""
    return mt.late_metric_report(parse_metrics(spark, tables_dir))


def stream_health_scorecard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily per-stream quality: frame-weighted rate and latency, peak audience, slow share."""
    return mt.stream_health_scorecard(metric_rows(spark, tables_dir))


def metrics_gap_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaps of more than 15 seconds between a stream's stored metric records."""
    return mt.metrics_gap_report(_stored(spark, tables_dir))


def latency_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metric records more than three deviations above their stream's mean latency."""
    return mt.latency_anomalies(metric_rows(spark, tables_dir))


def metrics_replay_consistency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Interval metrics of a replay against those first published, to catch consumer drift."""
    replay = mt.metric_rows(mt.validated_metrics(read_table(spark, tables_dir, "replay_metric_records")))
    return mt.replay_consistency(metric_rows(spark, tables_dir), replay)


def metrics_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored metrics plus new valid records whose natural key it lacks."""
    return mt.metrics_upsert(metric_rows(spark, tables_dir), _stored(spark, tables_dir))


def ingest_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Processed and rejected record counts per minute for both table writers."""
    return mt.ingest_stats(mt.validated_metrics(_records(spark, tables_dir)),
                           ch.validated_chat(read_table(spark, tables_dir, "chat_records")))


def interval_metrics_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Interval metric records from the video log and viewer presence."""
    frames = materialize(fr.ingest_frames(read_table(spark, tables_dir, "video_records")))
    presence = materialize(vw.viewer_presence(read_table(spark, tables_dir, "viewer_events")))
    return iv.interval_metrics(frames, presence)


def interval_metrics_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The overall per-stream report over freshly computed interval metrics."""
    rec = interval_metrics_publish(spark, tables_dir)
    return mt.stream_summary(rec.withColumnRenamed("tick", "metrics_timestamp"))
