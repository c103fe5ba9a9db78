"""Frame jobs over a folder of tables: each takes ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vidpulse.operators import frames as fr
from vidpulse.operators import viewers as vw
from vidpulse.session import materialize
from vidpulse.sources.tables import read_table


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "video_records")


def frames(spark: SparkSession, tables_dir: str, with_frame: bool = False, reuse: bool = False) -> DataFrame:
    """Decoded frames; ``reuse`` materializes them for jobs that read them several times."""
    f = fr.ingest_frames(_records(spark, tables_dir), with_frame=with_frame)
    return materialize(f) if reuse else f


def presence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Viewer presence materialized for jobs that read it several times."""
    return materialize(vw.viewer_presence(read_table(spark, tables_dir, "viewer_events")))


def video_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded frames, one per accepted record, with their bytes."""
    return frames(spark, tables_dir, with_frame=True)


def all_chunk_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every frame element of every decodable chunk, legacy multi-frame chunks included."""
    return fr.all_chunk_frames(_records(spark, tables_dir))


def frame_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each frame packed as a one-element chunk record keyed by its stream."""
    return fr.export_frame_records(frames(spark, tables_dir, with_frame=True))


def frame_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The payload a viewer receives per frame: JPEG data URL, latency, stream."""
    return fr.frame_payloads(frames(spark, tables_dir, with_frame=True))


def cap_frame_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frames kept under a 30 frames-per-second cap by send time."""
    return fr.cap_frame_rate(frames(spark, tables_dir), fps=30)


def frame_throughput(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frames, rate and last latency per stream and 5-second receive period."""
    return fr.frame_throughput(frames(spark, tables_dir))


def frame_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stream's newest frame."""
    return fr.frame_snapshots(frames(spark, tables_dir))


def trailing_fps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per frame, the frames of its stream seen in the last second."""
    return fr.trailing_fps(frames(spark, tables_dir))


def running_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cumulative chunks and frames per stream, advancing once per chunk."""
    return fr.running_totals(materialize(fr.all_chunk_frames(_records(spark, tables_dir))))


def rolling_latency_stddev(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per frame, the deviation of its stream's last 30 latencies."""
    return fr.rolling_latency_stddev(frames(spark, tables_dir, reuse=True))


def stream_stalls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaps of more than 5 seconds between a stream's frames, and gaps still open."""
    return fr.stream_stalls(frames(spark, tables_dir, reuse=True))


def stall_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stream: closed stalls, an open stall, total and longest stall time."""
    f = frames(spark, tables_dir, reuse=True)
    return fr.stall_summary(f, fr.stream_stalls(f))


def clock_skew_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per stream: negative and very late latencies and latency extremes."""
    return fr.clock_skew_report(frames(spark, tables_dir))


def frame_size_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frames and bytes per stream in power-of-two size buckets."""
    return fr.frame_size_histogram(frames(spark, tables_dir))


def latency_percentiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 95th and 99th percentile latency per stream."""
    return fr.latency_percentiles(frames(spark, tables_dir))


def watched_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Frames that arrive while their stream has a viewer."""
    return vw.watched_frames(frames(spark, tables_dir, reuse=True), presence(spark, tables_dir))


def room_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One delivery per frame and per viewer in the room when it arrives."""
    return vw.room_deliveries(frames(spark, tables_dir, reuse=True), presence(spark, tables_dir))


def delivery_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries, frames and bytes per stream and hour."""
    return vw.delivery_volume(frames(spark, tables_dir, reuse=True), presence(spark, tables_dir))
