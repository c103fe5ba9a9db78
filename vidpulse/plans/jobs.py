"""Batch jobs that write their results: tables, record logs and printed reports.

Each takes a tables folder and a target path.  Appends are keyed on the
natural key, so running a job twice leaves the target unchanged.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from vidpulse.operators import chat as ch
from vidpulse.operators import frames as fr
from vidpulse.operators import intervals as iv
from vidpulse.operators import metrics as mt
from vidpulse.operators import viewers as vw
from vidpulse.plans import metrics as pm
from vidpulse.sources.sinks import append_new, write_records, write_report
from vidpulse.sources.tables import read_table


def print_batch_report(spark: SparkSession, tables_dir: str, rows: int = 20, target: str | None = None) -> None:
    """The batch report job: the stored table's size and schema, then the first rows of both reports.

    The whole reports go to ``<target>/streams`` and ``<target>/hours``.
    """
    stored = read_table(spark, tables_dir, "stream_metrics")
    print(f"stream_metrics rows: {stored.count()}")
    stored.printSchema()
    for name, report in (("streams", mt.stream_summary(stored)), ("hours", mt.hourly_summary(stored))):
        write_report(report, rows, f"{target}/{name}" if target else None)


def write_frames(spark: SparkSession, tables_dir: str, frames_path: str, quarantine_path: str) -> None:
    """Decode the video log into the frames table and the quarantine, each record once."""
    records = read_table(spark, tables_dir, "video_records")
    decoded = fr.decode_video(records, with_frame=True)
    append_new(spark, fr.frames_from_decoded(decoded, with_frame=True), frames_path, ["partition", "offset"],
               partition_by=["partition"])
    rejects = decoded.filter(F.col("reject_reason").isNotNull()).select(
        "partition", "offset", "log_time", F.col("reject_reason").alias("reason"))
    append_new(spark, rejects, quarantine_path, ["partition", "offset"])


def export_frames(spark: SparkSession, tables_dir: str, target: str, partitions: int | None = None) -> None:
    """Pack every frame as a one-element chunk record keyed by stream and write the record log."""
    frames = fr.ingest_frames(read_table(spark, tables_dir, "video_records"), with_frame=True)
    write_records(fr.export_frame_records(frames), target, partitions)


def publish_interval_metrics(spark: SparkSession, tables_dir: str, target: str) -> None:
    """Publish the interval metrics as JSON records keyed by stream; ticks already published are skipped."""
    records = iv.metric_record_json(pm.interval_metrics_publish(spark, tables_dir))
    append_new(spark, records, target, ["stream_id", "tick"])


def publish_chat_submissions(spark: SparkSession, tables_dir: str, target: str) -> None:
    """Publish browser submissions as the chat topic's unkeyed UTF-8 JSON records."""
    subs = ch.chat_submit(read_table(spark, tables_dir, "chat_submissions"))
    body = F.to_json(F.struct("stream_id", "sender", "text", "timestamp"))
    out = subs.select(F.lit(None).cast("binary").alias("key"), F.encode(body, "UTF-8").alias("value"))
    out.write.mode("append").parquet(target)


def write_presence(spark: SparkSession, tables_dir: str, target: str) -> None:
    """Write the presence table; memberships already stored are skipped."""
    presence = vw.viewer_presence(read_table(spark, tables_dir, "viewer_events"))
    append_new(spark, presence, target, ["stream_id", "sid", "join_seq"])


def rewrite_chat_table(spark: SparkSession, tables_dir: str, target: str) -> None:
    """Write the stored chat table without second copies of one (partition, offset) to ``target``."""
    cleaned = ch.stored_messages_once(read_table(spark, tables_dir, "chat_messages"))
    cleaned.write.mode("errorifexists").parquet(target)


def merge_metrics(spark: SparkSession, tables_dir: str, target: str) -> None:
    """Write the stored metrics plus new valid records into ``target``, each natural key once.

    The first run copies the stored rows; later runs add only keys the
    target lacks, so a re-run with the same input changes nothing.
    """
    new = pm.metric_rows(spark, tables_dir)
    merged = mt.metrics_upsert(new, read_table(spark, tables_dir, "stream_metrics"))
    stored_rows = merged.filter(F.col("origin") == "stored")
    append_new(spark, stored_rows, target, ["stored_id"])
    fresh = merged.filter(F.col("origin") == "new")
    append_new(spark, fresh, target, ["stream_id", "metrics_timestamp"])
