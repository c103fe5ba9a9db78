"""Frame operators: from the video log to frames, rates, jitter and stalls.

Order-dependent measures (jitter over the last 30 frames, trailing FPS,
stalls, running totals) use :mod:`vidpulse.operators.sequence`, so the
busiest stream is spread over many tasks instead of one.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vidpulse.functions.exprs import (
    bucket_index,
    bucket_start,
    floor_div,
    micros,
    ms_between,
    round_half_up,
)
from vidpulse.operators import sequence as seq
from vidpulse.session import materialize
from vidpulse.sources.codec import decode_chunks, encode_frames

HOUR_US = 3_600_000_000
SECOND_US = 1_000_000
# Offsets per block when ordering by (partition, offset).
OFFSET_BLOCK = 1_000_000


def decode_video(records: DataFrame, with_frame: bool = False, with_log_time: bool = True,
                 default_stream: str | None = None) -> DataFrame:
    """One decoded row per distinct (partition, offset), accepted or rejected."""
    cols = ["partition", "offset", "value", "received_at", "processing_us"] + (["log_time"] if with_log_time else [])
    once = records_once(records.select(*cols)) if with_frame else records.select(*cols)
    decoded = decode_chunks(once, mode="first", with_frame=with_frame, default_stream=default_stream)
    return decoded if with_frame else decoded.dropDuplicates(["partition", "offset"])


def records_once(records: DataFrame, most_broadcast: int = 1_000_000) -> DataFrame:
    """One record per (partition, offset), reading the values once and leaving them where they are.

    Copies are found on the two numbers alone, and of each repeated record
    the first place is kept: file and row.  The records are then read once
    and copies at other places left out.  Only where places are unknown,
    since the records are not Parquet files, or where the list of repeated
    records is too long to broadcast, are values shuffled.
    """
    keys = ["partition", "offset"]
    place = F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    try:
        placed = records.select("*", place.alias("_place"))
    except AnalysisException:
        return records.dropDuplicates(keys)
    repeated = placed.groupBy(*keys).agg(F.min("_place").alias("_first"), F.count("*").alias("copies")).where("copies > 1").drop("copies")
    repeated = materialize(repeated, "repeated-records")
    if repeated.count() > most_broadcast:
        return records.dropDuplicates(keys)
    r = F.broadcast(repeated.toDF("_p", "_o", "_first"))
    surplus = (F.col("partition") == F.col("_p")) & (F.col("offset") == F.col("_o")) & (F.col("_place") != F.col("_first"))
    return placed.join(r, surplus, "left_anti").drop("_place")


def frames_from_decoded(decoded: DataFrame, with_frame: bool = False) -> DataFrame:
    """Accepted decoded records as typed frame rows."""
    sent_at = F.coalesce(F.timestamp_micros("sent_us"), F.col("received_at"))
    out = decoded.filter(F.col("reject_reason").isNull()).select(
        "partition", "offset", F.col("element_stream_id").alias("stream_id"),
        sent_at.alias("sent_at"), "received_at",
        ((micros("received_at") - micros(sent_at)) / F.lit(1000.0)).alias("latency_ms"),
        F.col("element_frame_bytes").alias("frame_bytes"), "processing_us", "frame")
    return out if with_frame else out.drop("frame")


def ingest_frames(records: DataFrame, with_frame: bool = False, default_stream: str | None = None) -> DataFrame:
    """The video consumer's frames: one typed row per accepted record.

    Only a chunk's first element is used.  Latency is receive minus send
    time in milliseconds, never clamped.  Producer retries at other offsets
    stay separate rows; copies of one (partition, offset) count once.  With
    ``default_stream``, frames without a stream id belong to that stream.
    """
    decoded = decode_video(records, with_frame, with_log_time=False, default_stream=default_stream)
    return frames_from_decoded(decoded, with_frame)


def video_rejects(records: DataFrame) -> DataFrame:
    """Records the video consumer cannot use, with the first reason that applies."""
    decoded = decode_video(records, with_frame=False)
    return decoded.filter(F.col("reject_reason").isNotNull()).select(
        "partition", "offset", "log_time", F.col("reject_reason").alias("reason"))


def all_chunk_frames(records: DataFrame) -> DataFrame:
    """Every element of every decodable chunk as a frame row, legacy chunks included."""
    cols = ["partition", "offset", "value", "received_at"]
    decoded = decode_chunks(records.select(*cols), mode="all", with_frame=False)
    rows = decoded.filter(F.col("reject_reason").isNull())
    rows = rows.dropDuplicates(["partition", "offset", "element_index"])
    return rows.select(
        "partition", "offset", "element_index", "chunk_size",
        F.col("element_stream_id").alias("stream_id"),
        F.coalesce(F.timestamp_micros("sent_us"), F.col("received_at")).alias("sent_at"),
        "received_at", F.col("element_frame_bytes").alias("frame_bytes"))


def export_frame_records(frames: DataFrame) -> DataFrame:
    """Producer side: each frame as a one-element compressed chunk keyed by stream."""
    return encode_frames(frames)


def frame_payloads(frames: DataFrame) -> DataFrame:
    """The payload a viewer receives: a JPEG data URL, the latency and the stream id."""
    b64 = F.regexp_replace(F.base64("frame"), r"[\r\n]", "")
    return frames.select("partition", "offset", "stream_id",
                         F.concat(F.lit("data:image/jpeg;base64,"), b64).alias("image"),
                         F.col("latency_ms").alias("latency"))


def cap_frame_rate(frames: DataFrame, fps: int = 30) -> DataFrame:
    """Keep the first frame per stream in each ``1/fps`` slot of send time.

    ``fps <= 0`` keeps every frame.  The pick is an aggregate (min of a
    struct), so it is combined map-side before the shuffle.
    """
    base = frames.select("partition", "offset", "stream_id", "sent_at")
    if fps <= 0:
        return base.withColumn("slot", F.lit(None).cast("bigint"))
    slot = floor_div(micros("sent_at") * F.lit(fps).cast("bigint"), 1_000_000)
    first = (base.withColumn("slot", slot)
             .groupBy("stream_id", "slot")
             .agg(F.min(F.struct("sent_at", "partition", "offset")).alias("k")))
    return first.select(F.col("k.partition").alias("partition"), F.col("k.offset").alias("offset"),
                        "stream_id", F.col("k.sent_at").alias("sent_at"), "slot")


def frame_throughput(frames: DataFrame, period_us: int = 5 * SECOND_US, time_col: str = "received_at") -> DataFrame:
    """Frames, FPS (one decimal) and last latency per stream and period.

    Periods are epoch-aligned on ``time_col``: receive time for the
    consumer's and viewer's rates, ``sent_at`` for the producer's.
    """
    per = (frames.withColumn("period_start", bucket_start(time_col, period_us))
           .groupBy("stream_id", "period_start")
           .agg(F.count(F.lit(1)).alias("frames"),
                F.max_by("latency_ms", F.struct("received_at", "offset")).alias("last_latency_ms")))
    fps = round_half_up(F.col("frames") / F.lit(period_us / SECOND_US), 1)
    return per.select("stream_id", "period_start", "frames", fps.alias("fps"), "last_latency_ms")


def frame_snapshots(frames: DataFrame, which: str = "latest") -> DataFrame:
    """Each stream's newest frame by (received_at, offset), or its first with ``which="first"``."""
    pick = F.max_by if which == "latest" else F.min_by
    last = frames.groupBy("stream_id").agg(
        pick(F.struct("partition", "offset", "received_at", "latency_ms", "frame_bytes"),
             F.struct("received_at", "offset")).alias("f"))
    return last.select("stream_id", "f.partition", "f.offset", "f.received_at", "f.latency_ms", "f.frame_bytes")


def _time_block(ts: str = "received_at", width_us: int = HOUR_US):
    return bucket_index(ts, width_us)


def frame_order(frames: DataFrame) -> DataFrame:
    """Add ``_idx``, each frame's 1-based position in its stream by (received_at, offset)."""
    return seq.row_index(frames, ["stream_id"], ["received_at", "offset", "partition"], _time_block())


def rolling_latency_stddev(frames: DataFrame, samples: int = 30) -> DataFrame:
    """Sample standard deviation of each stream's last ``samples`` latencies, per frame.

    Null below two samples; never reset by time; not rounded.
    """
    ordered = frame_order(frames.select("partition", "offset", "stream_id", "received_at", "latency_ms"))
    rolled = seq.rolling_rows(ordered, ["stream_id"], "_idx", samples,
                              {"latency_stddev_ms": F.stddev_samp("latency_ms")})
    return rolled.select("partition", "offset", "stream_id", "received_at", "latency_stddev_ms")


def trailing_fps(frames: DataFrame) -> DataFrame:
    """Frames of the stream seen in the last second, both ends inclusive.

    Frames sharing a receive time count up one by one in (offset,
    partition) order, as a per-frame counter would show them.
    """
    base = frames.select("partition", "offset", "stream_id", "received_at",
                         micros("received_at").alias("_t"))
    counted = seq.trailing_range_count(base, ["stream_id"], "_t", SECOND_US, "_before")
    w_same = Window.partitionBy("stream_id", "_t").orderBy("offset", "partition")
    out = counted.withColumn("trailing_fps", (F.col("_before") + F.row_number().over(w_same)).cast("int"))
    return out.select("partition", "offset", "stream_id", "received_at", "trailing_fps")


def running_totals(chunk_frames: DataFrame) -> DataFrame:
    """Cumulative chunks and frames per stream, advancing once per chunk."""
    per_record = (chunk_frames.groupBy("stream_id", "partition", "offset")
                  .agg(F.count(F.lit(1)).alias("_rows")))
    block = F.struct(F.col("partition"), floor_div(F.col("offset"), OFFSET_BLOCK))
    order = ["partition", "offset"]
    totals = seq.running_sum(per_record, ["stream_id"], order, F.lit(1).cast("bigint"), block, "total_chunks")
    totals = seq.running_sum(totals, ["stream_id"], order, F.col("_rows"), block, "total_frames")
    t = totals.select(F.col("stream_id").alias("_s"), F.col("partition").alias("_p"),
                      F.col("offset").alias("_o"), "total_chunks", "total_frames")
    joined = chunk_frames.join(t, chunk_frames["stream_id"].eqNullSafe(t["_s"])
                               & (chunk_frames["partition"] == t["_p"]) & (chunk_frames["offset"] == t["_o"]))
    return joined.select("partition", "offset", "element_index", "stream_id", "total_chunks", "total_frames")


def stream_stalls(frames: DataFrame, threshold_ms: float = 5000.0) -> DataFrame:
    """Gaps of more than ``threshold_ms`` between consecutive frames of a stream.

    A stream whose last frame lies more than the threshold before the
    newest frame of all streams also has an open stall (``stall_end`` null).
    """
    base = frames.select("stream_id", "received_at", "offset", "partition")
    nxt = seq.with_neighbour(base, ["stream_id"], ["received_at", "offset", "partition"], _time_block(),
                             ["received_at"], "next")
    closed = (nxt.filter(F.col("has_next"))
              .select("stream_id", F.col("received_at").alias("stall_start"),
                      F.col("next_received_at").alias("stall_end"))
              .withColumn("gap_ms", ms_between("stall_end", "stall_start"))
              .filter(F.col("gap_ms") > F.lit(threshold_ms)))
    last = frames.groupBy("stream_id").agg(F.max("received_at").alias("stall_start"))
    open_ = (with_global_max(last, frames, "received_at", "as_of").select("stream_id", "stall_start", F.lit(None).cast("timestamp").alias("stall_end"),
                          ms_between("as_of", "stall_start").alias("gap_ms"))
             .filter(F.col("gap_ms") > F.lit(threshold_ms)))
    return closed.unionByName(open_)


def scalar(df: DataFrame, expr: F.Column):
    """One aggregate value of ``df`` (a single-row result read by the driver)."""
    return df.agg(expr.alias("v")).first()["v"]


def with_global_max(df: DataFrame, source: DataFrame, column: str, out: str) -> DataFrame:
    """Attach the latest ``source[column]`` timestamp to every row of ``df`` as a literal.

    The value travels as epoch microseconds, so no time zone is involved.
    """
    latest = scalar(source, F.max(micros(column)))
    return df.withColumn(out, F.timestamp_micros(F.lit(latest).cast("bigint")))


def stall_summary(frames: DataFrame, stalls: DataFrame) -> DataFrame:
    """Per stream with frames: closed stalls, an open one, total and longest stall time."""
    per = stalls.groupBy("stream_id").agg(
        F.count_if(F.col("stall_end").isNotNull()).alias("stalls"),
        F.max(F.col("stall_end").isNull()).alias("open_stall"),
        F.sum(F.when(F.col("stall_end").isNotNull(), F.col("gap_ms") / F.lit(1000.0))).alias("stalled_seconds"),
        F.max(F.when(F.col("stall_end").isNotNull(), F.col("gap_ms") / F.lit(1000.0))).alias("longest_stall_seconds"))
    streams = frames.select("stream_id").distinct()
    p = per.withColumnRenamed("stream_id", "_s")
    out = streams.join(p, streams["stream_id"].eqNullSafe(p["_s"]), "left")
    return out.select(
        "stream_id", F.coalesce("stalls", F.lit(0)).cast("bigint").alias("stalls"),
        F.coalesce("open_stall", F.lit(False)).alias("open_stall"),
        F.coalesce("stalled_seconds", F.lit(0.0)).alias("stalled_seconds"), "longest_stall_seconds")


def clock_skew_report(frames: DataFrame, late_ms: float = 10_000.0) -> DataFrame:
    """Per stream: negative-latency frames, very late frames and latency extremes."""
    per = frames.groupBy("stream_id").agg(
        F.count(F.lit(1)).alias("frames"),
        F.count_if(F.col("latency_ms") < 0).alias("negative_frames"),
        F.count_if(F.col("latency_ms") > F.lit(late_ms)).alias("late_frames"),
        F.min("latency_ms").alias("min_latency_ms"), F.max("latency_ms").alias("max_latency_ms"))
    return per.withColumn("negative_share", F.col("negative_frames") / F.col("frames"))


def frame_size_histogram(frames: DataFrame) -> DataFrame:
    """Frames and bytes per stream in power-of-two size buckets."""
    fb = F.col("frame_bytes")
    guess = F.pow(F.lit(2.0), F.floor(F.log2(fb))).cast("bigint")
    low = (F.when(fb < 1, F.lit(0).cast("bigint"))
           .when(guess > fb, guess / 2)
           .when(guess * 2 <= fb, guess * 2)
           .otherwise(guess)).cast("bigint")
    return (frames.withColumn("bucket_low", low).groupBy("stream_id", "bucket_low")
            .agg(F.count(F.lit(1)).alias("frames"), F.sum("frame_bytes").alias("total_bytes")))


def latency_percentiles(frames: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 95th and 99th percentile latency per stream (mergeable sketch)."""
    q = F.percentile_approx("latency_ms", [0.5, 0.95, 0.99], accuracy)
    per = frames.groupBy("stream_id").agg(F.count(F.lit(1)).alias("frames"), q.alias("q"))
    return per.select("stream_id", "frames", F.col("q")[0].alias("p50_ms"),
                      F.col("q")[1].alias("p95_ms"), F.col("q")[2].alias("p99_ms"))
