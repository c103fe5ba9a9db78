"""Structured Streaming versions of the live jobs.

Each ``build_*`` function turns a streaming DataFrame into the live result;
each ``run_*`` function starts the query with a checkpoint and a sink and,
for replays, runs it until the input is drained (``availableNow``).  Sinks
write one folder per micro-batch, named by batch id, so a batch retried
after a failure replaces its own output and nothing else.  Consumers of an
update-mode sink keep each key's row from the latest batch.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from vidpulse.functions.exprs import floor_div, round_half_up, ts_from_epoch_seconds
from vidpulse.functions.jsonrec import METRIC_STRUCT, chat_classified, lenient_metrics
from vidpulse.operators import chat as ch
from vidpulse.operators import frames as fr
from vidpulse.operators import intervals as iv
from vidpulse.operators import metrics as mt
from vidpulse.schemas import FRAMES
from vidpulse.session import work_dir
from vidpulse.sources.codec import decode_chunks
from vidpulse.sources.sinks import ensure_folder, table_exists
from vidpulse.sources.tables import limited, read_stream

BATCH_COL = "_batch"
RUN_COL = "_run"


def table_glob(tables_dir: str, name: str) -> str:
    """A path a file stream accepts for a table stored as ``<name>.parquet``."""
    return f"{tables_dir.rstrip('/')}/{name}[.]parquet"


def batch_sink(path: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch writer: one folder per query and batch id; a committed batch is not written again.

    A batch repeated after a stop still runs, without output: its state is
    saved only by running it.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        target = batch_folder(batch, path, batch_id)
        if table_exists(batch.sparkSession, f"{target}/_SUCCESS"):
            batch.write.format("noop").mode("overwrite").save()
        else:
            batch.write.mode("overwrite").parquet(target)

    return write


def query_id(batch: DataFrame) -> str:
    """The id of the running query, which stays with its checkpoint."""
    return batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")


def batch_folder(batch: DataFrame, path: str, batch_id: int) -> str:
    return f"{path.rstrip('/')}/{RUN_COL}={query_id(batch)}/{BATCH_COL}={batch_id}"


def record_sink(path: str, *reduced: tuple[str, Callable[[DataFrame], DataFrame]]) -> Callable[[DataFrame, int], None]:
    """Like ``batch_sink``, for rows with ``partition`` and ``offset`` that are to be written once.

    Redelivered rows are recognised by what earlier batches wrote, at or
    above the batch's lowest offsets.  So a row may come at any time, and no
    watermark drops it.  Each of ``reduced`` names another folder and how to
    add up a batch's new rows for it.
    """
    keys = ["partition", "offset"]
    outputs = [(batch_sink(path), lambda rows: rows), *((batch_sink(folder), reduce) for folder, reduce in reduced)]

    def write_batch(rows: DataFrame, batch_id: int) -> None:
        for sink, reduce in outputs:
            sink(reduce(rows), batch_id)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, own = batch.sparkSession, batch_folder(batch, path, batch_id)
        rows = batch.dropDuplicates(keys).persist()
        try:
            lows = rows.groupBy("partition").agg(F.min("offset").alias("low")).collect()
            if lows and table_exists(spark, path):
                later = F.lit(False)
                for r in lows:
                    later = later | (F.col("partition") == r["partition"]) & (F.col("offset") >= r["low"])
                seen = (spark.read.schema("partition int, offset long").option("recursiveFileLookup", "true").parquet(path)
                        .where(later & ~F.col("_metadata.file_path").contains(own.rpartition("/" + RUN_COL)[2] + "/")))
                write_batch(rows.join(seen.select(*keys), keys, "left_anti"), batch_id)
            else:
                write_batch(rows, batch_id)
        finally:
            rows.unpersist()

    return write


def run_query(stream: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str,
              output_mode: str = "append", trigger: dict | None = None):
    """Start a streaming query; with the default trigger, drain the input and stop."""
    trig = trigger or {"availableNow": True}
    q = (stream.writeStream.outputMode(output_mode).foreachBatch(sink)
         .option("checkpointLocation", checkpoint).trigger(**trig).start())
    if trig.get("availableNow"):
        q.awaitTermination()
        q.stop()
    return q


def read_sink_stream(spark: SparkSession, path: str, schema: StructType, files_per_trigger: int | None = None) -> DataFrame:
    """Stream the rows a batch sink writes, as they land (its batch folders are not a column)."""
    return limited(spark.readStream.schema(schema).option("recursiveFileLookup", "true"), files_per_trigger).parquet(path)


def read_batches(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Every row a batch sink wrote, with its batch id."""
    return _written_rows(spark, path, schema).drop("_written")


def _written_rows(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    batch = StructField(BATCH_COL, LongType())
    if not table_exists(spark, path):
        return spark.createDataFrame([], StructType([*schema.fields, batch, StructField("_written", TimestampType())]))
    rows = spark.read.schema(StructType([*schema.fields, StructField(RUN_COL, StringType()), batch])).parquet(path)
    return rows.withColumn("_written", F.col("_metadata.file_modification_time")).drop(RUN_COL)


def latest_versions(spark: SparkSession, path: str, schema: StructType, keys: list[str]) -> DataFrame:
    """Each key's row from the latest batch of an update-mode sink."""
    rows = _written_rows(spark, path, schema)
    w = Window.partitionBy(*keys).orderBy(F.col("_written").desc(), F.col(BATCH_COL).desc())
    return rows.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn", "_written", BATCH_COL)


# ---- live stream health --------------------------------------------------------

HEALTH_SCHEMA = StructType([
    StructField("window_start", TimestampType()), StructField("window_end", TimestampType()),
    StructField("stream_id", StringType()), StructField("avg_fps", DoubleType()),
    StructField("max_viewers", IntegerType()), StructField("avg_latency", DoubleType()),
    StructField("frames_in_window", LongType()), StructField("last_ingested_at", TimestampType()),
])


METRIC_LOG = StructType([
    StructField("partition", IntegerType()), StructField("offset", LongType()), *METRIC_STRUCT.fields[1:],
    StructField("event_time", TimestampType()), StructField("ingestion_time", TimestampType()),
])


def build_metric_log(records: DataFrame) -> DataFrame:
    """Metric records as typed rows, to be written once each by ``record_sink``."""
    parsed = lenient_metrics(records.select("partition", "offset", "log_time", "value"))
    return (parsed.withColumn("event_time", ts_from_epoch_seconds(F.col("timestamp")))
            .withColumn("ingestion_time", F.current_timestamp()).select(*METRIC_LOG.names))


def build_live_health(metrics: DataFrame, delay: str = "10 seconds", duration: str = "30 seconds",
                      slide: str = "10 seconds") -> DataFrame:
    """Sliding windows per stream over the metric log; a late row still counts in windows that are open."""
    agg = mt.sliding_health_agg(metrics.withWatermark("event_time", delay), duration, slide, [F.max("ingestion_time").alias("last_ingested_at")])
    return agg.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                      "stream_id", "avg_fps", "max_viewers", "avg_latency", "frames_in_window", "last_ingested_at")


LIVE_TRIGGER = {"processingTime": "5 seconds"}
REPLAY = {"availableNow": True}


def run_live_health(spark: SparkSession, source: str, sink: str, checkpoint: str, trigger: dict | None = None) -> list:
    """The live health job: emits changed windows every 5 s (update mode).

    One query writes each metric record once to a log beside the checkpoint,
    the other windows that log.  Both are returned: watch both.
    """
    log = f"{checkpoint}-log"
    ensure_folder(spark, log)
    records = run_query(build_metric_log(read_stream(spark, source, "metric_records")), record_sink(log),
                        f"{checkpoint}-records", "append", trigger or LIVE_TRIGGER)
    stream = build_live_health(read_sink_stream(spark, log, METRIC_LOG))
    return [records, run_query(stream, batch_sink(sink), checkpoint, "update", trigger or LIVE_TRIGGER)]


def live_stream_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the metrics topic through the live health job; the last version of each window."""
    base = work_dir(spark, "live-health")
    run_live_health(spark, table_glob(tables_dir, "metric_records"), f"{base}/out", f"{base}/checkpoint", REPLAY)
    return latest_versions(spark, f"{base}/out", HEALTH_SCHEMA, ["window_start", "stream_id"])


# ---- live viewer counts ---------------------------------------------------------

DELTA_SCHEMA = StructType([
    StructField("seq", LongType()), StructField("event_time", TimestampType()),
    StructField("stream_id", StringType()), StructField("delta", LongType()),
])
SESSION_STATE = StructType([StructField("streams", StringType()), StructField("last_seq", LongType()),
                            StructField("last_ms", LongType())])
COUNT_SCHEMA = StructType([
    StructField("seq", LongType()), StructField("event_time", TimestampType()),
    StructField("stream_id", StringType()), StructField("viewer_count", IntegerType()),
])
COUNT_STATE = StructType([StructField("count", LongType())])


SESSION_IDLE_MS = 3_600_000


def _session_deltas(key, pdfs: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """Per session: +1 on a first join, 0 on a repeat, -1 per stream on disconnect.

    A session in no room is forgotten after an hour of event time without
    events, so state stays bounded by the sessions currently watching.
    """
    columns = ["seq", "event_time", "stream_id", "delta"]
    if state.hasTimedOut:
        state.remove()
        yield pd.DataFrame([], columns=columns)
        return
    streams, last_seq, last_ms = ((json.loads(state.get[0]), state.get[1], state.get[2]) if state.exists
                                  else ([], None, None))
    rows = pd.concat(list(pdfs)).sort_values("seq")
    out = []
    for seq, t, action, stream in zip(rows["seq"], rows["event_time"], rows["action"], rows["stream_id"]):
        if last_seq is not None and seq <= last_seq:
            continue
        last_seq = int(seq)
        last_ms = int(pd.Timestamp(t).value // 1_000_000)
        if action == "join":
            if stream is None or stream == "" or (isinstance(stream, float) and pd.isna(stream)):
                continue
            new = stream not in streams
            if new:
                streams.append(stream)
            out.append((seq, t, stream, 1 if new else 0))
        elif action == "disconnect":
            out.extend((seq, t, s, -1) for s in streams)
            streams = []
    state.update((json.dumps(streams), last_seq, last_ms))
    if not streams and last_ms is not None:
        state.setTimeoutTimestamp(max(last_ms + SESSION_IDLE_MS, state.getCurrentWatermarkMs() + 1))
    yield pd.DataFrame(out, columns=columns)


def _stream_counts(key, pdfs: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """Per stream: the running viewer count after each delta, in sequence order."""
    count = state.get[0] if state.exists else 0
    rows = pd.concat(list(pdfs)).sort_values("seq")
    counts = []
    for d in rows["delta"]:
        count += int(d)
        counts.append(count)
    state.update((count,))
    rows = rows.assign(viewer_count=counts)
    yield rows[["seq", "event_time", "stream_id", "viewer_count"]]


def build_session_deltas(events: DataFrame, delay: str = "1 hour") -> DataFrame:
    """Resolve joins and disconnects per session into per-stream count deltas."""
    return events.withWatermark("event_time", delay).groupBy("sid").applyInPandasWithState(
        _session_deltas, DELTA_SCHEMA, SESSION_STATE, "append", GroupStateTimeout.EventTimeTimeout)


def build_stream_counts(deltas: DataFrame) -> DataFrame:
    """Running viewer count per stream from session deltas, in sequence order."""
    return deltas.groupBy("stream_id").applyInPandasWithState(
        _stream_counts, COUNT_SCHEMA, COUNT_STATE, "append", GroupStateTimeout.NoTimeout)


def run_live_viewer_counts(spark: SparkSession, source: str, base: str, trigger: dict | None = None) -> None:
    """Two queries: session state turns events into per-stream deltas, stream state counts them."""
    events = read_stream(spark, source, "viewer_events")
    ensure_folder(spark, f"{base}/deltas")
    run_query(build_session_deltas(events), batch_sink(f"{base}/deltas"), f"{base}/checkpoint-sessions",
              "append", trigger)
    deltas = read_sink_stream(spark, f"{base}/deltas", DELTA_SCHEMA)
    run_query(build_stream_counts(deltas), batch_sink(f"{base}/counts"), f"{base}/checkpoint-counts",
              "append", trigger)


def live_viewer_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the viewer log through the live counters; the announced count per event and stream."""
    base = work_dir(spark, "live-viewers")
    run_live_viewer_counts(spark, table_glob(tables_dir, "viewer_events"), base)
    return read_batches(spark, f"{base}/counts", COUNT_SCHEMA).drop(BATCH_COL)


# ---- live presence table ---------------------------------------------------------

PRESENCE_SCHEMA = StructType([
    StructField("stream_id", StringType()), StructField("sid", StringType()),
    StructField("joined_at", TimestampType()), StructField("left_at", TimestampType()),
    StructField("join_seq", LongType()), StructField("version", LongType()),
])
PRESENCE_STATE = StructType([StructField("open", StringType()), StructField("last_seq", LongType()),
                             StructField("last_ms", LongType())])


def _session_presence(key, pdfs: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """Per session: a membership row when it opens, and again with ``left_at`` when it closes."""
    columns = [f.name for f in PRESENCE_SCHEMA.fields]
    if state.hasTimedOut:
        state.remove()
        yield pd.DataFrame([], columns=columns)
        return
    sid = key[0]
    members, last_seq, last_ms = ((json.loads(state.get[0]), state.get[1], state.get[2]) if state.exists
                                  else ({}, None, None))
    rows = pd.concat(list(pdfs)).sort_values("seq")
    out = []
    for seq, t, action, stream in zip(rows["seq"], rows["event_time"], rows["action"], rows["stream_id"]):
        if last_seq is not None and seq <= last_seq:
            continue
        last_seq = int(seq)
        t_us = int(pd.Timestamp(t).value // 1000)
        last_ms = t_us // 1000
        if action == "join":
            if stream is None or stream == "" or (isinstance(stream, float) and pd.isna(stream)):
                continue
            if stream not in members:
                members[stream] = [int(seq), t_us]
                out.append((stream, sid, t_us, None, int(seq), int(seq)))
        elif action == "disconnect":
            out.extend((s, sid, j[1], t_us, j[0], int(seq)) for s, j in members.items())
            members = {}
    state.update((json.dumps(members), last_seq, last_ms))
    if not members and last_ms is not None:
        state.setTimeoutTimestamp(max(last_ms + SESSION_IDLE_MS, state.getCurrentWatermarkMs() + 1))

    def to_ts(us):
        return None if us is None else pd.Timestamp(us, unit="us", tz="UTC")

    yield pd.DataFrame([(a, b, to_ts(c), to_ts(d), e, f) for a, b, c, d, e, f in out], columns=columns)


def build_live_presence(events: DataFrame, delay: str = "1 hour") -> DataFrame:
    """Membership rows as sessions join and disconnect; ``version`` orders a membership's rows."""
    return events.withWatermark("event_time", delay).groupBy("sid").applyInPandasWithState(
        _session_presence, PRESENCE_SCHEMA, PRESENCE_STATE, "append", GroupStateTimeout.EventTimeTimeout)


def latest_memberships(rows: DataFrame) -> DataFrame:
    """The presence table: each membership's latest row."""
    w = Window.partitionBy("stream_id", "sid", "join_seq").orderBy(F.col("version").desc())
    return rows.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").select(
        "stream_id", "sid", "joined_at", "left_at", "join_seq")


def live_viewer_presence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the viewer log through the live presence table."""
    base = work_dir(spark, "live-presence")
    stream = build_live_presence(read_stream(spark, table_glob(tables_dir, "viewer_events"), "viewer_events"))
    run_query(stream, batch_sink(f"{base}/out"), f"{base}/checkpoint", "append", REPLAY)
    return latest_memberships(read_batches(spark, f"{base}/out", PRESENCE_SCHEMA))


# ---- each frame once, without its picture ---------------------------------------

FRAME_LOG = StructType([
    StructField("partition", IntegerType()), StructField("offset", LongType()), StructField("received_at", TimestampType()),
    StructField("is_frame", IntegerType()), StructField("stream_id", StringType()), StructField("latency_ms", DoubleType()),
    StructField("frame_bytes", LongType()), StructField("processing_us", LongType()),
])


def build_frame_log(records: DataFrame) -> DataFrame:
    """Every video record with its receive time, without pictures; ``is_frame`` is 0 for those the ingest cannot use."""
    columns = ["partition", "offset", "value", "received_at", "processing_us"]
    decoded = decode_chunks(records.select(*columns), mode="first", with_frame=False)
    sent_at = F.coalesce(F.timestamp_micros("sent_us"), F.col("received_at"))
    return decoded.select("partition", "offset", "received_at", F.col("reject_reason").isNull().cast("int").alias("is_frame"),
                          F.col("element_stream_id").alias("stream_id"),
                          ((F.unix_micros("received_at") - F.unix_micros(sent_at)) / 1000.0).alias("latency_ms"),
                          F.col("element_frame_bytes").alias("frame_bytes"), "processing_us")


# ---- live stall alerts ----------------------------------------------------------

ALERT_SCHEMA = StructType([
    StructField("stream_id", StringType()), StructField("stall_start", TimestampType()),
    StructField("alert_at", TimestampType()), StructField("cleared_at", TimestampType()),
])
ALERT_STATE = StructType([StructField("spans", StringType())])
MARK_SCHEMA = StructType([StructField("log", StringType()), StructField("t", TimestampType())])


def mark_read(spark: SparkSession, marks: str, at_us: int, *logs: str) -> None:
    """Note in the folder ``marks`` that ``logs`` hold nothing more from before ``at_us``.

    A live job waits for the slowest of its logs.  A mark moves on a log that
    is quiet, or has ended.
    """
    rows = spark.createDataFrame([(log, at_us) for log in logs], "log string, us long")
    rows.select("log", F.timestamp_micros("us").alias("t")).write.mode("append").parquet(marks)


def _stall_alerts(threshold_us: int, clock: str = "event"):
    """Per stream: spans of frames without a stall, as ``[first, last, told]``, until no late frame can change them.

    ``told`` is what was last reported of the stall after the span: 0 nothing,
    -1 that it began, else when it ended.
    """
    def fn(key, pdfs: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        if key[0] is None:
            return
        times = [[int(a), int(b), 0] for pdf in pdfs for a, b in zip(pdf["first_us"], pdf["last_us"])]
        spans: list[list[int]] = []
        for first, last, told in sorted((json.loads(state.get[0]) if state.exists else []) + times):
            if not spans or first - spans[-1][1] > threshold_us:
                spans.append([first, last, told])
            elif last > spans[-1][1]:
                spans[-1][1:] = [last, told]
        if clock == "event":
            read_to = state.getCurrentWatermarkMs() * 1000
        else:
            read_to = spans[-1][1] + threshold_us + 2000 if state.hasTimedOut else spans[-1][0]
        out, due = [], []
        for span, following in zip(spans, [*spans[1:], None]):
            ended = following[0] if following else -1
            deadline = span[1] + threshold_us + (0 if following else 1001)  # watermarks are whole milliseconds
            if span[2] == ended:
                continue
            if deadline <= read_to:
                out.append((key[0], span[1], span[1] + threshold_us, ended if following else None))
                span[2] = ended
            else:
                due.append(deadline)
        while len(spans) > 1 and spans[1][0] <= read_to:
            del spans[0]
        state.update((json.dumps(spans),))
        if clock == "processing":
            if not state.hasTimedOut:
                state.setTimeoutDuration(threshold_us // 1000)
        elif due:
            state.setTimeoutTimestamp(max(min(due), read_to) // 1000 + 1)
        if out:
            yield _alert_frame(out)

    return fn


def _alert_frame(out: list[tuple]) -> pd.DataFrame:
    def to_ts(us):
        return None if us is None else pd.Timestamp(us, unit="us", tz="UTC")

    return pd.DataFrame([(s, to_ts(a), to_ts(b), to_ts(c)) for s, a, b, c in out],
                        columns=["stream_id", "stall_start", "alert_at", "cleared_at"])


FRAME_SPANS = StructType([
    StructField("stream_id", StringType()), StructField("received_at", TimestampType()),
    StructField("first_us", LongType()), StructField("last_us", LongType()),
])


def frame_spans(frame_log: DataFrame) -> DataFrame:
    """First and last frame of each stream and second: all that a search for longer gaps needs."""
    t = F.unix_micros("received_at")
    spans = frame_log.where("is_frame = 1 and stream_id is not null").groupBy("stream_id", floor_div(t, 1_000_000).alias("second")).agg(
        F.max("received_at").alias("received_at"), F.min(t).alias("first_us"), F.max(t).alias("last_us"))
    return spans.select(*FRAME_SPANS.names)


def build_stall_alerts(spans: DataFrame, marks: DataFrame | None = None, threshold_us: int = 5_000_000,
                       clock: str = "event", delay: str = "10 seconds") -> DataFrame:
    """Alert when a stream has been silent past the threshold; clear on its next frame.

    ``spans`` come from ``frame_spans``.  ``clock="event"`` raises an alert
    once frames ``delay`` after the deadline have been read, of any stream,
    or ``marks`` say so: a frame that comes up to ``delay`` behind others
    raises no false alert.  An alert is reported again when it is cleared.
    ``clock="processing"`` raises it after the threshold of wall clock
    without a frame, so a platform where every stream is silent is still
    alerted; the alert row carries the same event-time fields.
    """
    if marks is not None:
        spans = spans.unionByName(marks.select(F.col("t").alias("received_at")), allowMissingColumns=True)
    if clock == "event":
        spans = spans.withWatermark("received_at", delay)
        timeout = GroupStateTimeout.EventTimeTimeout
    else:
        timeout = GroupStateTimeout.ProcessingTimeTimeout
    return spans.groupBy("stream_id").applyInPandasWithState(
        _stall_alerts(threshold_us, clock), ALERT_SCHEMA, ALERT_STATE, "append", timeout)


def _newest_event_us(query, delay_s: int) -> int | None:
    """The newest event time that a stopped query has read, in whole milliseconds rounded up."""
    times = [p["eventTime"] for p in query.recentProgress if p["eventTime"]]
    newest = [pd.Timestamp(t["max"]) for t in times if "max" in t]
    newest += [pd.Timestamp(t["watermark"]) + pd.Timedelta(seconds=delay_s) for t in times if not t["watermark"].startswith("1970")]
    return max(newest).value // 1000 + 1000 if newest else None


def run_stall_alerts(spark: SparkSession, source: str, base: str, trigger: dict | None = None,
                     clock: str = "event", close: bool = False, files_per_trigger: int | None = None) -> list:
    """The stall alerter over a video log folder, with its checkpoint and sink.

    One query logs each frame once and adds up its spans, the other watches
    those; both are returned.  With ``close`` the log has ended: its last ten seconds are judged too.
    """
    for folder in ("frames", "spans", "marks"):
        ensure_folder(spark, f"{base}/{folder}")
    log = run_query(build_frame_log(read_stream(spark, source, "video_records", files_per_trigger)),
                    record_sink(f"{base}/frames", (f"{base}/spans", lambda rows: one_file(frame_spans(rows)))), f"{base}/checkpoint-frames", "append", trigger)

    def run():
        stream = build_stall_alerts(read_sink_stream(spark, f"{base}/spans", FRAME_SPANS, files_per_trigger),
                                    read_sink_stream(spark, f"{base}/marks", MARK_SCHEMA), clock=clock)
        return run_query(stream, batch_sink(f"{base}/alerts"), f"{base}/checkpoint", "append", trigger)

    query = run()
    if close and (newest := _newest_event_us(query, 10)):
        mark_read(spark, f"{base}/marks", newest + 10_000_000, "frames")
        query = run()
    return [log, query]


def live_stall_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the video log through the stall alerter; the last state of each alert."""
    base = work_dir(spark, "live-stalls")
    run_stall_alerts(spark, table_glob(tables_dir, "video_records"), base, close=True)
    return latest_versions(spark, f"{base}/alerts", ALERT_SCHEMA, ["stream_id", "stall_start"])


# ---- live frame throughput -------------------------------------------------------

THROUGHPUT_SCHEMA = StructType([
    StructField("stream_id", StringType()), StructField("period_start", TimestampType()),
    StructField("frames", LongType()), StructField("fps", DoubleType()), StructField("last_latency_ms", DoubleType()),
])


def build_live_throughput(frame_log: DataFrame, delay: str = "10 seconds", period: str = "5 seconds",
                          period_seconds: float = 5.0) -> DataFrame:
    """Frames, rate and last latency per stream and receive period, re-emitted as each period changes.

    The frame log holds each record once, so a late frame still counts while
    its period is open.
    """
    frames = frame_log.where("is_frame = 1").withWatermark("received_at", delay)
    per = frames.groupBy(F.window("received_at", period).alias("w"), "stream_id").agg(
        F.count(F.lit(1)).alias("frames"),
        F.max_by("latency_ms", F.struct("received_at", "offset")).alias("last_latency_ms"))
    return per.select("stream_id", F.col("w.start").alias("period_start"), "frames",
                      round_half_up(F.col("frames") / F.lit(period_seconds), 1).alias("fps"),
                      "last_latency_ms")


def run_live_throughput(spark: SparkSession, source: str, base: str, trigger: dict | None = None, files_per_trigger: int | None = None) -> list:
    """The rate readout in ``<base>/out``: one query logs each frame once, the other windows that log."""
    ensure_folder(spark, f"{base}/frames")
    log = run_query(build_frame_log(read_stream(spark, source, "video_records", files_per_trigger)), record_sink(f"{base}/frames"),
                    f"{base}/checkpoint-frames", "append", trigger)
    periods = build_live_throughput(read_sink_stream(spark, f"{base}/frames", FRAME_LOG))
    return [log, run_query(periods, batch_sink(f"{base}/out"), f"{base}/checkpoint", "update", trigger)]


def live_frame_throughput(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the video log through the live rate readout; the last version of each period."""
    base = work_dir(spark, "live-throughput")
    run_live_throughput(spark, table_glob(tables_dir, "video_records"), base)
    return latest_versions(spark, f"{base}/out", THROUGHPUT_SCHEMA, ["stream_id", "period_start"])


# ---- live chat feed -------------------------------------------------------------

FEED_SCHEMA = StructType([
    StructField("id", StringType()), StructField("stream_id", StringType()), StructField("sender", StringType()),
    StructField("text", StringType()), StructField("timestamp", DoubleType()),
])


def build_live_chat(records: DataFrame) -> DataFrame:
    """Decodable chat objects with their ``partition-offset`` id; ``record_sink`` writes each once."""
    rows = ch.live_feed_rows(chat_classified(records.select("partition", "offset", "log_time", "value")))
    return rows.select("partition", "offset", "id", "stream_id", "sender", "text", "timestamp")


def live_chat_broadcast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the chat topic through the live feed; each delivered row once."""
    base = work_dir(spark, "live-chat")
    stream = build_live_chat(read_stream(spark, table_glob(tables_dir, "chat_records"), "chat_records"))
    run_query(stream, record_sink(f"{base}/feed"), f"{base}/checkpoint")
    return read_batches(spark, f"{base}/feed", FEED_SCHEMA).drop(BATCH_COL)


# ---- resumable video ingest ------------------------------------------------------

def ingest_sink(spark: SparkSession, frames_path: str, quarantine_path: str) -> Callable[[DataFrame, int], None]:
    """Idempotent foreachBatch writer for decoded video records.

    Rows whose (partition, offset) the tables already hold are dropped, so
    a replayed batch or a redelivered copy adds nothing.  The check reads
    only the Kafka partitions of the batch, at or above its lowest offset.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.dropDuplicates(["partition", "offset"]).persist()
        try:
            lows = batch.groupBy("partition").agg(F.min("offset").alias("_low")).collect()
            for target, keep in ((frames_path, F.col("reject_reason").isNull()),
                                 (quarantine_path, F.col("reject_reason").isNotNull())):
                part = batch.filter(keep)
                if target == frames_path:
                    part = fr.frames_from_decoded(part, with_frame=True)
                else:
                    part = part.select("partition", "offset", "log_time", F.col("reject_reason").alias("reason"))
                if table_exists(batch.sparkSession, target) and lows:
                    cond = None
                    for r in lows:
                        c = (F.col("partition") == r["partition"]) & (F.col("offset") >= r["_low"])
                        cond = c if cond is None else cond | c
                    seen = spark.read.schema("partition int, offset long").parquet(target).filter(cond)
                    part = part.join(seen, ["partition", "offset"], "left_anti")
                part.write.mode("append").partitionBy("partition").parquet(target)
        finally:
            batch.unpersist()

    return write


def build_video_ingest(records: DataFrame) -> DataFrame:
    """The video log decoded for the resumable ingest, frame bytes included."""
    return decode_chunks(records.select("partition", "offset", "value", "log_time", "received_at",
                                        "processing_us"), mode="first", with_frame=True)


def run_video_ingest(spark: SparkSession, source: str, frames_path: str, quarantine_path: str, checkpoint: str,
                     files_per_trigger: int | None = None, trigger: dict | None = None):
    """Decode the video log into the frames table and the quarantine, resuming from ``checkpoint``."""
    stream = build_video_ingest(read_stream(spark, source, "video_records", files_per_trigger))
    return run_query(stream, ingest_sink(spark, frames_path, quarantine_path), checkpoint, "append", trigger)


def resume_video_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the resumable ingest over the video log, restart it once, and read the frames table."""
    base = work_dir(spark, "video-ingest")
    args = (table_glob(tables_dir, "video_records"), f"{base}/frames", f"{base}/quarantine", f"{base}/checkpoint")
    run_video_ingest(spark, *args)
    run_video_ingest(spark, *args)
    schema = FRAMES
    return spark.read.schema(schema).parquet(f"{base}/frames").select(*[f.name for f in schema.fields])


# ---- live interval metrics -------------------------------------------------------

#: What one batch holds of a stream and interval: frames, or changes of its audience.
FRAME_SLOTS = StructType([
    StructField("stream_id", StringType()), StructField("slot", LongType()), StructField("t", TimestampType()),
    StructField("first_us", LongType()), StructField("frames", LongType()), StructField("latency_ms", DoubleType()),
    StructField("processing_us", LongType()), StructField("processed", LongType()), StructField("frame_bytes", LongType()),
    StructField("recent", StringType()),
])
VIEWER_SLOTS = StructType([*FRAME_SLOTS.fields[:4], StructField("delta", LongType())])
INTERVAL_SCHEMA = StructType([
    StructField("stream_id", StringType()), StructField("tick", TimestampType()),
    StructField("interval_sec", DoubleType()), StructField("frame_count", IntegerType()),
    StructField("processing_fps", DoubleType()), StructField("average_latency_ms", DoubleType()),
    StructField("average_processing_time_ms", DoubleType()), StructField("average_frame_kbytes", DoubleType()),
    StructField("viewer_count", IntegerType()), StructField("kafka_last_offset", LongType()),
    StructField("kafka_partition", IntegerType()), StructField("latency_stddev_ms", DoubleType()),
])
INTERVAL_STATE = StructType([StructField("state", StringType())])


def _half_up(x: float, places: int) -> float:
    scale = 10.0 ** places
    return float(np.floor(x * scale + 0.5) / scale)


def _stdev(values: list[float]) -> float | None:
    return float(np.std(values, ddof=1)) if len(values) >= 2 else None


def _slot(time: F.Column, interval_us: int) -> F.Column:
    """End of the interval that holds ``time``."""
    return ((floor_div(time, interval_us) + 1) * interval_us).alias("slot")


def one_file(sums: DataFrame) -> DataFrame:
    """Sums of one batch as one file, so that who streams them never sees the end of a batch before its beginning.

    They are a row per stream and interval, however many frames there were.
    """
    return sums.repartition(1)


def frame_slots(frame_log: DataFrame, interval_us: int = 5_000_000, samples: int = 30) -> DataFrame:
    """Frames added up by stream and interval, with the newest latencies, which the jitter measure needs one by one.

    An interval holds no more frames of a stream than its producer can send.
    """
    t = F.unix_micros("received_at")
    newest = F.sort_array(F.collect_list(F.array(t, "offset", "partition", "latency_ms")), asc=False)
    return frame_log.where("is_frame = 1 and stream_id is not null").groupBy("stream_id", _slot(t, interval_us)).agg(
        F.max("received_at").alias("t"), F.min(t).alias("first_us"), F.count("*").alias("frames"), F.sum("latency_ms").alias("latency_ms"),
        F.sum("processing_us").alias("processing_us"), F.count("processing_us").alias("processed"),
        F.sum("frame_bytes").alias("frame_bytes"), F.to_json(F.slice(newest, 1, samples)).alias("recent"))


def viewer_slots(deltas: DataFrame, interval_us: int = 5_000_000) -> DataFrame:
    """Joins less leaves by stream and interval; a leave alone does not start a stream's clock."""
    t = F.unix_micros("event_time")
    return deltas.groupBy("stream_id", _slot(t, interval_us)).agg(
        F.max("event_time").alias("t"), F.min(F.when(F.col("delta") >= 0, t)).alias("first_us"), F.sum("delta").alias("delta"))


def _add_slot(slots: dict, r, samples: int) -> None:
    """Add a row of ``frame_slots`` to what is known of its interval; a stream's late frames come in rows of their own."""
    known = slots.setdefault(str(int(r.slot)), [0, 0.0, 0, 0, 0, []])
    added = (int(r.frames), float(r.latency_ms), 0 if pd.isna(r.processing_us) else int(r.processing_us), int(r.processed),
             0 if pd.isna(r.frame_bytes) else int(r.frame_bytes))
    known[:5] = [a + b for a, b in zip(known, added)]
    known[5] = sorted(known[5] + json.loads(r.recent), reverse=True)[:samples]


def _emit_ready(st: dict, sid: str, watermark_us: int, interval_us: int, samples: int) -> list[tuple]:
    """Close every tick at or before the watermark; counters reset, latencies carry over."""
    origin = st["origin"] if st["origin"] is not None else st["first_t"]
    ticks: dict[int, list[str]] = {}
    for slot in sorted(st["slots"], key=int):
        # A stream's first tick comes too soon if it began just before it: those frames join the next one.
        ticks.setdefault(int(slot) + (interval_us if int(slot) - origin <= 100_000 else 0), []).append(slot)
    out = []
    for tick, slots in sorted(ticks.items()):
        if tick > watermark_us:
            st["next"] = tick
            break
        sums = [st["slots"].pop(slot) for slot in slots]
        if st["last"] is not None and tick <= st["last"]:
            continue
        n, latency, processing, processed, size = (sum(s[i] for s in sums) for i in range(5))
        newest = sorted((r for s in sums for r in s[5]), reverse=True)[:samples]
        st["lat"] = [*st["lat"], *(r[3] for r in reversed(newest))][-samples:]
        span = (tick - (st["last"] if st["last"] is not None else origin)) / 1e6
        viewers = st["base"] + sum(d for slot, d in st["views"].items() if int(slot) <= tick)
        sd = _stdev(st["lat"])
        out.append((sid, pd.Timestamp(tick, unit="us", tz="UTC"), _half_up(span, 3), n, _half_up(n / span, 2), _half_up(latency / n, 2),
                    _half_up(processing / processed / 1000.0, 3) if processed else None, _half_up(size / n / 1024.0, 2),
                    int(viewers), int(newest[0][1]), int(newest[0][2]), _half_up(sd, 2) if sd is not None else None))
        st["last"], st["origin"] = tick, origin
    else:
        st["next"] = None
    passed = [slot for slot in st["views"] if int(slot) <= watermark_us]
    st["base"] += sum(st["views"].pop(slot) for slot in passed)
    return out


def _interval_state(interval_us: int, samples: int):
    """Per stream: sums of the intervals that the watermark has not passed, the last latencies, and the audience."""
    def fn(key, pdfs: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        sid = key[0]
        if sid is None:
            return
        st = json.loads(state.get[0]) if state.exists else {
            "origin": None, "first_t": None, "last": None, "lat": [], "slots": {}, "views": {}, "base": 0}
        if not state.hasTimedOut:
            for r in (r for pdf in pdfs for r in pdf.itertuples(index=False)):
                if pd.isna(r.delta):
                    _add_slot(st["slots"], r, samples)
                else:
                    slot = str(int(r.slot))
                    st["views"][slot] = st["views"].get(slot, 0) + int(r.delta)
                if not pd.isna(r.first_us):
                    st["first_t"] = int(r.first_us) if st["first_t"] is None else min(st["first_t"], int(r.first_us))
        wm_ms = state.getCurrentWatermarkMs()
        out = _emit_ready(st, sid, wm_ms * 1000 if wm_ms > 0 else -(2 ** 62), interval_us, samples)
        state.update((json.dumps(st),))
        if st["next"] is not None:
            state.setTimeoutTimestamp(max(st["next"] // 1000 - 1, wm_ms + 1))
        if out:
            yield pd.DataFrame(out, columns=[f.name for f in INTERVAL_SCHEMA.fields])

    return fn


def build_live_intervals(frames: DataFrame, viewers: DataFrame, marks: DataFrame,
                         delay: str = "10 seconds", interval_us: int = 5_000_000, samples: int = 30) -> DataFrame:
    """Per-stream state over ``frame_slots`` and ``viewer_slots``; a record per tick once both logs have passed it.

    Each log has a watermark of its own and the lower one counts, so either
    may be read ahead.  ``marks`` move on a log that is quiet (``mark_read``).
    """
    read = lambda log: marks.where(F.col("log") == log).select("t")
    both = [rows.unionByName(read(log), allowMissingColumns=True).withWatermark("t", delay) for rows, log in ((frames, "frames"), (viewers, "viewers"))]
    return both[0].unionByName(both[1], allowMissingColumns=True).groupBy("stream_id").applyInPandasWithState(
        _interval_state(interval_us, samples), INTERVAL_SCHEMA, INTERVAL_STATE, "append",
        GroupStateTimeout.EventTimeTimeout)


def intervals_sink(path: str, publish_path: str | None = None) -> Callable[[DataFrame, int], None]:
    """Write each batch's interval records, and the same records as keyed JSON when asked."""
    records = batch_sink(path)
    published = batch_sink(publish_path) if publish_path else None

    def write(batch: DataFrame, batch_id: int) -> None:
        records(batch, batch_id)
        if published is not None:
            published(iv.metric_record_json(batch), batch_id)

    return write


def run_live_intervals(spark: SparkSession, video_source: str, viewer_source: str, base: str, close: bool = False,
                       trigger: dict | None = None, publish_path: str | None = None, files_per_trigger: int | None = None) -> None:
    """The consumer's live metrics: sessions resolve disconnects, both logs are added up by interval, stream state emits ticks.

    Records go to ``<base>/intervals``; with ``publish_path`` they are also
    published as JSON metric records keyed by stream, nulls written.  With
    ``close`` both logs have ended and every remaining tick is emitted.
    """
    for folder in ("frames", "frame-slots", "viewer-slots", "marks", "intervals"):
        ensure_folder(spark, f"{base}/{folder}")
    audience = batch_sink(f"{base}/viewer-slots")
    run_query(build_session_deltas(read_stream(spark, viewer_source, "viewer_events", files_per_trigger)),
              lambda batch, batch_id: audience(one_file(viewer_slots(batch)), batch_id), f"{base}/checkpoint-sessions", "append", trigger)
    run_query(build_frame_log(read_stream(spark, video_source, "video_records", files_per_trigger)),
              record_sink(f"{base}/frames", (f"{base}/frame-slots", lambda rows: one_file(frame_slots(rows)))), f"{base}/checkpoint-frames", "append", trigger)

    def run():
        stream = build_live_intervals(read_sink_stream(spark, f"{base}/frame-slots", FRAME_SLOTS, files_per_trigger),
                                      read_sink_stream(spark, f"{base}/viewer-slots", VIEWER_SLOTS, files_per_trigger),
                                      read_sink_stream(spark, f"{base}/marks", MARK_SCHEMA))
        run_query(stream, intervals_sink(f"{base}/intervals", publish_path), f"{base}/checkpoint-intervals", "append", trigger)

    run()
    if close:
        mark_read(spark, f"{base}/marks", 2 ** 62 // 1000, "frames", "viewers")
        run()


def live_interval_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the video and viewer logs through the live consumer, then close the input."""
    base = work_dir(spark, "live-intervals")
    run_live_intervals(spark, table_glob(tables_dir, "video_records"), table_glob(tables_dir, "viewer_events"),
                       base, close=True)
    return read_batches(spark, f"{base}/intervals", INTERVAL_SCHEMA).drop(BATCH_COL)


# ---- live video health -----------------------------------------------------------

VIDEO_HEALTH_SCHEMA = StructType(HEALTH_SCHEMA.fields[:-1])


def run_live_video_health(spark: SparkSession, video_source: str, viewer_source: str, base: str, close: bool = False,
                          trigger: dict | None = None, files_per_trigger: int | None = None) -> None:
    """The whole monitoring path: logs to interval metrics, published as JSON, to sliding windows in ``<base>/health``.

    Ticks are emitted in order of event time, give or take a batch, so the
    windows lose none.
    """
    run_live_intervals(spark, video_source, viewer_source, base, close, trigger, f"{base}/published", files_per_trigger)
    ticks = read_sink_stream(spark, f"{base}/intervals", INTERVAL_SCHEMA).withColumnRenamed("tick", "event_time")
    windows = build_live_health(ticks.withColumn("ingestion_time", F.current_timestamp())).drop("last_ingested_at")
    run_query(windows, batch_sink(f"{base}/health"), f"{base}/checkpoint-health", "update", trigger)


def live_video_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the video and viewer logs through the monitoring path; the last version of each window."""
    base = work_dir(spark, "live-video-health")
    run_live_video_health(spark, table_glob(tables_dir, "video_records"), table_glob(tables_dir, "viewer_events"), base, close=True)
    return latest_versions(spark, f"{base}/health", VIDEO_HEALTH_SCHEMA, ["window_start", "stream_id"])
