"""The video consumer's interval metrics: one record per stream every 5 seconds.

With ``n`` frames since the stream's previous record, a record carries the
interval since that record (not a fixed 5 s: after an idle gap it spans the
whole gap), ``n``, FPS over that interval, mean latency, processing time and
size, the viewer count at the tick, the last frame's position, and the
jitter (standard deviation of the last 30 latencies) at the last frame.

A frame's tick is the next epoch-aligned multiple of the interval strictly
after its receive time, moved one tick on while it lies within 0.1 s of the
stream's origin (its first frame or first join, whichever is earlier).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidpulse.functions.exprs import floor_div, micros, round_half_up
from vidpulse.operators import frames as fr
from vidpulse.operators import sequence as seq
from vidpulse.operators import viewers as vw
from vidpulse.session import materialize

MIN_INTERVAL_US = 100_000
DAY_US = 86_400_000_000

RECORD_COLUMNS = ["stream_id", "tick", "interval_sec", "frame_count", "processing_fps", "average_latency_ms",
                  "average_processing_time_ms", "average_frame_kbytes", "viewer_count", "kafka_last_offset",
                  "kafka_partition", "latency_stddev_ms"]


def stream_origins(frames: DataFrame, presence: DataFrame) -> DataFrame:
    """Per stream with frames: the earlier of its first frame and its first join, in microseconds."""
    ff = frames.groupBy("stream_id").agg(F.min("received_at").alias("_ff"))
    fj = vw.first_join(presence)
    o = ff.join(fj, "stream_id", "left")
    return o.select("stream_id", micros(F.least("_ff", "first_join")).alias("_origin"))


def interval_metrics(frames: DataFrame, presence: DataFrame, interval_us: int = 5_000_000,
                     samples: int = 30) -> DataFrame:
    """Interval metric records per stream and tick."""
    f = frames.select("partition", "offset", "stream_id", "received_at", "latency_ms", "processing_us",
                      "frame_bytes")
    ordered = fr.frame_order(f)
    rolled = seq.rolling_rows(ordered, ["stream_id"], "_idx", samples,
                              {"_sd": F.stddev_samp("latency_ms")})
    origins = stream_origins(frames, presence)
    t = micros("received_at")
    tick = (floor_div(t, interval_us) + 1) * F.lit(interval_us)
    r = rolled.join(origins, "stream_id").withColumn("_tick", tick)
    r = r.withColumn("_tick", F.when(F.col("_tick") - F.col("_origin") <= MIN_INTERVAL_US,
                                     F.col("_tick") + F.lit(interval_us)).otherwise(F.col("_tick")))
    per = r.groupBy("stream_id", "_tick").agg(
        F.first("_origin").alias("_origin"),
        F.count(F.lit(1)).alias("_n"),
        F.avg("latency_ms").alias("_lat"),
        F.avg("processing_us").alias("_proc"),
        F.avg("frame_bytes").alias("_bytes"),
        F.max_by(F.struct("offset", "partition", "_sd"), F.struct("received_at", "offset")).alias("_last"))
    per = materialize(per)
    prev = seq.with_neighbour(per, ["stream_id"], ["_tick"], floor_div(F.col("_tick"), DAY_US), ["_tick"], "prev")
    interval = F.col("_tick") - F.coalesce(F.col("prev__tick"), F.col("_origin"))
    rec = prev.select(
        "stream_id", F.timestamp_micros("_tick").alias("tick"),
        round_half_up(interval / F.lit(1e6), 3).alias("interval_sec"),
        F.col("_n").cast("int").alias("frame_count"),
        round_half_up(F.col("_n") / (interval / F.lit(1e6)), 2).alias("processing_fps"),
        round_half_up(F.col("_lat"), 2).alias("average_latency_ms"),
        round_half_up(F.col("_proc") / F.lit(1000.0), 3).alias("average_processing_time_ms"),
        round_half_up(F.col("_bytes") / F.lit(1024.0), 2).alias("average_frame_kbytes"),
        F.col("_last.offset").alias("kafka_last_offset"), F.col("_last.partition").alias("kafka_partition"),
        round_half_up(F.col("_last._sd"), 2).alias("latency_stddev_ms"))
    counted = vw.active_at(rec, "tick", presence, "viewer_count", start_inclusive=False)
    return counted.withColumn("viewer_count", F.col("viewer_count").cast("int")).select(*RECORD_COLUMNS)


def metric_record_json(records: DataFrame) -> DataFrame:
    """Interval records as keyed JSON metric records, nulls written explicitly."""
    body = F.struct(*[(F.unix_micros("tick") / F.lit(1e6)).alias("timestamp") if c == "tick" else F.col(c)
                      for c in RECORD_COLUMNS])
    return records.select(F.encode("stream_id", "UTF-8").alias("key"),
                          F.encode(F.to_json(body, {"ignoreNullFields": "false"}), "UTF-8").alias("value"),
                          "stream_id", "tick")
