"""Declared schemas of the platform's logs and tables.

Every reader passes one of these, so a scan never infers types and a
streaming read has the schema it needs.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BinaryType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _s(*fields: tuple) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


# The video topic as the consumer read it: one compressed chunk per record.
VIDEO_RECORDS = _s(
    ("partition", IntegerType()), ("offset", LongType()), ("key", BinaryType()),
    ("value", BinaryType()), ("log_time", TimestampType()), ("received_at", TimestampType()),
    ("processing_us", LongType()),
)

# A topic of JSON records (metrics, chat).
JSON_RECORDS = _s(
    ("partition", IntegerType()), ("offset", LongType()), ("key", BinaryType()),
    ("value", BinaryType()), ("log_time", TimestampType()),
)

# The stored metrics table.  Measures are 32-bit floats as stored.
STREAM_METRICS = _s(
    ("id", LongType()), ("stream_id", StringType()), ("metrics_timestamp", TimestampType()),
    ("interval_sec", FloatType()), ("frame_count", IntegerType()), ("processing_fps", FloatType()),
    ("average_latency_ms", FloatType()), ("average_processing_time_ms", FloatType()),
    ("average_frame_kbytes", FloatType()), ("viewer_count", IntegerType()),
    ("latency_stddev_ms", FloatType()), ("kafka_last_offset", LongType()),
    ("kafka_partition", IntegerType()), ("created_at", TimestampType()),
)

# The stored chat table.
CHAT_MESSAGES = _s(
    ("id", LongType()), ("stream_id", StringType()), ("sender_sid", StringType()),
    ("message_text", StringType()), ("timestamp", TimestampType()), ("kafka_offset", LongType()),
    ("kafka_partition", IntegerType()), ("created_at", TimestampType()),
)

# Chat messages as browsers sent them.
CHAT_SUBMISSIONS = _s(
    ("sid", StringType()), ("stream_id", StringType()), ("message", StringType()),
    ("submitted_at", TimestampType()),
)

# Viewer socket events: join (with a stream) and disconnect (without one).
VIEWER_EVENTS = _s(
    ("sid", StringType()), ("seq", LongType()), ("event_time", TimestampType()),
    ("action", StringType()), ("stream_id", StringType()),
)

# Producer start, stop and fail requests.
CONTROL_EVENTS = _s(
    ("producer_id", StringType()), ("seq", LongType()), ("event_time", TimestampType()),
    ("action", StringType()), ("stream_id", StringType()),
)

TABLES: dict[str, StructType] = {
    "video_records": VIDEO_RECORDS,
    "metric_records": JSON_RECORDS,
    "replay_metric_records": JSON_RECORDS,
    "chat_records": JSON_RECORDS,
    "stream_metrics": STREAM_METRICS,
    "chat_messages": CHAT_MESSAGES,
    "chat_submissions": CHAT_SUBMISSIONS,
    "viewer_events": VIEWER_EVENTS,
    "control_events": CONTROL_EVENTS,
}

# Frames as the video consumer receives them.
FRAMES = _s(
    ("partition", IntegerType()), ("offset", LongType()), ("stream_id", StringType()),
    ("sent_at", TimestampType()), ("received_at", TimestampType()), ("latency_ms", DoubleType()),
    ("frame_bytes", LongType()), ("processing_us", LongType()), ("frame", BinaryType()),
)
