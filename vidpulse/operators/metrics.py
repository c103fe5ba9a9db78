"""Metrics operators: the metrics topic, the stored metrics table and their reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vidpulse.functions.exprs import bucket_index, micros, seconds_between, ts_from_epoch_seconds, utc_day
from vidpulse.functions.jsonrec import lenient_metrics, strict_metrics
from vidpulse.operators import sequence as seq
from vidpulse.sources.tables import distinct_records

WIRE_FIELDS = ["stream_id", "timestamp", "interval_sec", "frame_count", "processing_fps",
               "average_latency_ms", "average_processing_time_ms", "average_frame_kbytes",
               "viewer_count", "kafka_last_offset", "kafka_partition", "latency_stddev_ms"]
MEASURES = ["interval_sec", "frame_count", "processing_fps", "average_latency_ms",
            "average_processing_time_ms", "average_frame_kbytes", "viewer_count",
            "latency_stddev_ms", "kafka_last_offset", "kafka_partition"]
DOUBLE_MEASURES = ["interval_sec", "processing_fps", "average_latency_ms", "average_processing_time_ms",
                   "average_frame_kbytes", "latency_stddev_ms"]
HOUR_US = 3_600_000_000
MINUTE_US = 60_000_000
DAY_US = 86_400_000_000


def parse_metrics(records: DataFrame) -> DataFrame:
    """Lenient typed read of the metrics topic, as the live health job sees it.

    A field is null when absent or not of its JSON type; a record that is
    not a JSON object gives an all-null row.  ``event_time`` is the record's
    ``timestamp`` at the nearest microsecond.
    """
    parsed = lenient_metrics(distinct_records(records).select("partition", "offset", "log_time", "value"))
    return parsed.select("partition", "offset", "log_time", *WIRE_FIELDS,
                         ts_from_epoch_seconds(F.col("timestamp")).alias("event_time"))


def with_ingestion_time(parsed: DataFrame) -> DataFrame:
    """Add ``ingestion_time``, the clock at processing."""
    return parsed.withColumn("ingestion_time", F.current_timestamp())


def validated_metrics(records: DataFrame) -> DataFrame:
    """Every distinct record with the writer's converted fields and ``reject_reason``.

    Rules, first failing wins: ``bad_json`` (null or not JSON after dropping
    invalid UTF-8 bytes), ``not_object``, ``missing_field`` (any field but
    ``latency_stddev_ms`` absent or null) and ``bad_type``.
    """
    return strict_metrics(distinct_records(records).select("partition", "offset", "log_time", "value"))


def validate_metrics(records: DataFrame) -> DataFrame:
    """Every distinct metric record with its ``reject_reason`` (null when valid)."""
    return validated_metrics(records).select("partition", "offset", "reject_reason")


def metric_rows(validated: DataFrame) -> DataFrame:
    """Valid records under their stored names, one per (stream_id, metrics_timestamp).

    Of repeats of one key the lowest (partition, offset) wins; the pick is
    an aggregate, combined map-side before the shuffle.
    """
    ok = validated.filter(F.col("reject_reason").isNull()).withColumn(
        "metrics_timestamp", ts_from_epoch_seconds(F.col("timestamp")))
    best = ok.groupBy("stream_id", "metrics_timestamp").agg(
        F.min(F.struct(F.col("partition").alias("source_partition"),
                       F.col("offset").alias("source_offset"), *MEASURES)).alias("r"))
    return best.select("stream_id", "metrics_timestamp", *[F.col(f"r.{m}").alias(m) for m in MEASURES],
                       "r.source_partition", "r.source_offset")


def metric_rejects(validated: DataFrame) -> DataFrame:
    """Rejected metric records with their append time and reason."""
    return validated.filter(F.col("reject_reason").isNotNull()).select(
        "partition", "offset", "log_time", F.col("reject_reason").alias("reason"))


def widen(stored: DataFrame) -> DataFrame:
    """Stored 32-bit float measures as doubles."""
    return stored.select(*[F.col(c).cast("double").alias(c) if c in DOUBLE_MEASURES else F.col(c)
                           for c in stored.columns])


def stream_summary(stored: DataFrame) -> DataFrame:
    """Per stream: unweighted mean FPS and latency, peak viewers and total frames."""
    m = widen(stored)
    return m.groupBy("stream_id").agg(
        F.avg("processing_fps").alias("overall_avg_fps"),
        F.max("viewer_count").alias("overall_max_viewers"),
        F.avg("average_latency_ms").alias("overall_avg_latency"),
        F.sum("frame_count").cast("bigint").alias("total_frames_recorded"))


def hourly_summary(stored: DataFrame) -> DataFrame:
    """Per UTC hour (``yyyy-MM-dd HH``) and stream: mean FPS, peak viewers, mean latency."""
    m = widen(stored).withColumn("hour", F.concat_ws(
        " ", utc_day("metrics_timestamp").cast("string"),
        F.lpad(F.pmod(bucket_index("metrics_timestamp", HOUR_US), F.lit(24)).cast("string"), 2, "0")))
    return (m.groupBy("hour", "stream_id").agg(
        F.avg("processing_fps").alias("hourly_avg_fps"),
        F.max("viewer_count").alias("hourly_max_viewers"),
        F.avg("average_latency_ms").alias("hourly_avg_latency"))
        .orderBy("hour", "stream_id"))


def sliding_health_agg(parsed: DataFrame, duration: str, slide: str, extra: list | None = None) -> DataFrame:
    """Health aggregates per sliding window and stream (batch and streaming)."""
    w = F.window("event_time", duration, slide)
    aggs = [F.avg("processing_fps").alias("avg_fps"), F.max("viewer_count").alias("max_viewers"),
            F.avg("average_latency_ms").alias("avg_latency"),
            F.sum("frame_count").cast("bigint").alias("frames_in_window")] + (extra or [])
    return parsed.groupBy(w.alias("window"), "stream_id").agg(*aggs)


def sliding_stream_health(parsed: DataFrame, duration: str = "30 seconds", slide: str = "10 seconds") -> DataFrame:
    """Per window ``[start, start + duration)`` sliding by ``slide`` and stream: health measures.

    Each record lands in ``duration / slide`` windows, so window frame counts
    must not be summed.  Rows without an event time are dropped.
    """
    agg = sliding_health_agg(parsed.filter(F.col("event_time").isNotNull()), duration, slide)
    return agg.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                      "stream_id", "avg_fps", "max_viewers", "avg_latency", "frames_in_window")


def late_metric_report(parsed: DataFrame, delay_us: int = 10_000_000, duration_us: int = 30_000_000,
                       slide_us: int = 10_000_000, block_us: int = 1_000_000) -> DataFrame:
    """Records behind the lateness bound when they arrive, and the windows they miss.

    The bound for a record is the largest event time among records appended
    strictly before it, minus the delay.  The running maximum is blocked by
    second of append time (all streams share one order): within a second a
    range window, across seconds a running maximum of per-second maxima,
    itself blocked by day.
    """
    rows = parsed.filter(F.col("event_time").isNotNull()).select(
        "partition", "offset", "stream_id", "event_time", "log_time",
        micros("event_time").alias("_et"), micros("log_time").alias("_lt"),
        bucket_index("log_time", block_us).alias("_b"))
    # Largest event time among rows appended strictly before each row, in its block.
    w_in = Window.partitionBy("_b").orderBy("_lt").rangeBetween(Window.unboundedPreceding, -1)
    local = rows.withColumn("_prior", F.max("_et").over(w_in))
    # Largest event time of all earlier blocks: a blocked running maximum over one row per block.
    blocks = rows.groupBy("_b").agg(F.max("_et").alias("_bmax")).withColumn("_g", F.lit(0))
    blocks = seq.running_agg(blocks, ["_g"], ["_b"], F.col("_bmax"), F.floor(F.col("_b") * F.lit(block_us) / DAY_US),
                             "_before", "max", inclusive=False)
    blocks = blocks.select(F.col("_b").alias("_rb"), "_before")
    j = local.join(blocks, local["_b"] == blocks["_rb"], "left")
    seen = F.greatest(F.col("_prior"), F.col("_before"))
    j = j.withColumn("_seen", seen).withColumn("_bound", F.col("_seen") - F.lit(delay_us))
    late = j.filter(F.col("_et") < F.col("_bound"))
    first_end = F.col("_et") - F.pmod(F.col("_et"), F.lit(slide_us)) + F.lit(slide_us)
    n = duration_us // slide_us
    missed = sum((first_end + F.lit(k * slide_us) <= F.col("_bound")).cast("int") for k in range(n))
    return late.select("partition", "offset", "stream_id", "event_time", "log_time",
                       ((F.col("_seen") - F.col("_et")) / F.lit(1000.0)).alias("behind_ms"),
                       missed.cast("int").alias("windows_missed"))


def stream_health_scorecard(rows: DataFrame, slow_ms: float = 200.0) -> DataFrame:
    """Daily per-stream quality: frame-weighted rate and latency, peak viewers, slow share."""
    per = rows.withColumn("day", utc_day("metrics_timestamp")).groupBy("stream_id", "day").agg(
        F.count(F.lit(1)).alias("records"),
        F.sum("frame_count").cast("bigint").alias("total_frames"),
        F.sum("interval_sec").alias("total_seconds"),
        F.sum(F.col("average_latency_ms") * F.col("frame_count")).alias("_lat_frames"),
        F.max("viewer_count").alias("max_viewers"),
        F.avg((F.col("average_latency_ms") > F.lit(slow_ms)).cast("double")).alias("slow_share"))
    return per.select(
        "stream_id", "day", "records", "total_frames", "total_seconds",
        F.when(F.col("total_seconds") != 0, F.col("total_frames") / F.col("total_seconds")).alias("weighted_fps"),
        F.when(F.col("total_frames") != 0, F.col("_lat_frames") / F.col("total_frames")).alias("weighted_latency_ms"),
        "max_viewers", "slow_share")


def metrics_gap_report(stored: DataFrame, gap_seconds: float = 15.0) -> DataFrame:
    """Consecutive stored records of a stream more than ``gap_seconds`` apart."""
    keys = stored.select("stream_id", "metrics_timestamp").distinct()
    nxt = seq.with_neighbour(keys, ["stream_id"], ["metrics_timestamp"], bucket_index("metrics_timestamp", 24 * HOUR_US),
                             ["metrics_timestamp"], "next")
    gaps = nxt.filter(F.col("has_next")).select(
        "stream_id", F.col("metrics_timestamp").alias("gap_start"),
        F.col("next_metrics_timestamp").alias("gap_end"))
    gaps = gaps.withColumn("gap_seconds", seconds_between("gap_end", "gap_start"))
    return gaps.filter(F.col("gap_seconds") > F.lit(gap_seconds))


def latency_anomalies(rows: DataFrame, min_rows: int = 10, sigmas: float = 3.0) -> DataFrame:
    """Records whose mean latency is more than ``sigmas`` deviations above their stream's mean."""
    stats = rows.groupBy("stream_id").agg(
        F.count(F.lit(1)).alias("_n"), F.avg("average_latency_ms").alias("stream_mean"),
        F.stddev_samp("average_latency_ms").alias("stream_sd"))
    stats = stats.filter(F.col("_n") >= min_rows).withColumnRenamed("stream_id", "_s")
    j = rows.join(stats, rows["stream_id"] == stats["_s"])
    out = j.filter((F.col("stream_sd") > 0)
                   & (F.col("average_latency_ms") > F.col("stream_mean") + F.lit(sigmas) * F.col("stream_sd")))
    return out.select("stream_id", "metrics_timestamp", "average_latency_ms", "stream_mean", "stream_sd",
                      ((F.col("average_latency_ms") - F.col("stream_mean")) / F.col("stream_sd")).alias("z"))


def replay_consistency(topic: DataFrame, replay: DataFrame) -> DataFrame:
    """Metric rows of two runs over one video topic, paired by stream and tick, with the measures that differ.

    Both sides are rows of :func:`metric_rows`.  ``status`` is ``same``,
    ``drift``, ``topic_only`` or ``replay_only``; differences are replay
    minus topic, and null where a side has no such row.
    """
    keys = ["stream_id", "metrics_timestamp"]
    both = (topic.select(*keys, F.struct(*MEASURES).alias("t"))
            .join(replay.select(*keys, F.struct(*MEASURES).alias("r")), keys, "full"))
    paired = F.col("t").isNotNull() & F.col("r").isNotNull()
    differing = F.array(*(F.when(~F.col(f"t.{m}").eqNullSafe(F.col(f"r.{m}")), F.lit(m)) for m in MEASURES))
    drifted = F.when(paired, F.array_join(differing, ","))
    diff = lambda m, kind: F.col(f"r.{m}").cast(kind) - F.col(f"t.{m}").cast(kind)
    return both.select(
        *keys,
        F.when(F.col("r").isNull(), "topic_only").when(F.col("t").isNull(), "replay_only")
        .when(drifted == "", "same").otherwise("drift").alias("status"),
        drifted.alias("drifted"), diff("frame_count", "bigint").alias("frame_count_diff"),
        diff("viewer_count", "bigint").alias("viewer_count_diff"), diff("average_latency_ms", "double").alias("latency_diff_ms"))


UPSERT_COLUMNS = ["origin", "stored_id", "stream_id", "metrics_timestamp", *MEASURES]


def metrics_upsert(new_rows: DataFrame, stored: DataFrame) -> DataFrame:
    """The stored table plus each new record whose (stream_id, metrics_timestamp) it lacks."""
    kept = widen(stored).select(F.lit("stored").alias("origin"), F.col("id").alias("stored_id"),
                                "stream_id", "metrics_timestamp", *MEASURES)
    keys = stored.select("stream_id", "metrics_timestamp")
    fresh = new_rows.join(keys, ["stream_id", "metrics_timestamp"], "left_anti")
    fresh = fresh.select(F.lit("new").alias("origin"), F.lit(None).cast("bigint").alias("stored_id"),
                         "stream_id", "metrics_timestamp", *MEASURES)
    return kept.unionByName(fresh)


def ingest_stats(metric_validated: DataFrame, chat_validated: DataFrame, period: str = "60 seconds") -> DataFrame:
    """Processed and rejected record counts per writer and minute of append time."""
    both = (metric_validated.select(F.lit("metrics").alias("source"), "log_time", "reject_reason")
            .unionByName(chat_validated.select(F.lit("chat").alias("source"), "log_time", "reject_reason")))
    per = both.groupBy("source", F.window("log_time", period).alias("w")).agg(
        F.count_if(F.col("reject_reason").isNull()).alias("processed"),
        F.count_if(F.col("reject_reason").isNotNull()).alias("errors"))
    return per.select("source", F.col("w.start").alias("window_start"), "processed", "errors")


# Reference SQL (DuckDB) over the stored metrics table, used to check the reports.
STREAM_SUMMARY_SQL = """
SELECT stream_id,
       avg(CAST(processing_fps AS DOUBLE)) AS overall_avg_fps,
       max(viewer_count) AS overall_max_viewers,
       avg(CAST(average_latency_ms AS DOUBLE)) AS overall_avg_latency,
       CAST(sum(frame_count) AS BIGINT) AS total_frames_recorded
FROM stream_metrics
GROUP BY stream_id
"""

HOURLY_SUMMARY_SQL = """
SELECT strftime(metrics_timestamp AT TIME ZONE 'UTC', '%Y-%m-%d %H') AS hour, stream_id,
       avg(CAST(processing_fps AS DOUBLE)) AS hourly_avg_fps,
       max(viewer_count) AS hourly_max_viewers,
       avg(CAST(average_latency_ms AS DOUBLE)) AS hourly_avg_latency
FROM stream_metrics
GROUP BY 1, 2
ORDER BY 1, 2
"""

METRICS_GAP_SQL = """
WITH k AS (SELECT DISTINCT stream_id, metrics_timestamp FROM stream_metrics),
n AS (SELECT stream_id, metrics_timestamp AS gap_start,
             lead(metrics_timestamp) OVER (PARTITION BY stream_id ORDER BY metrics_timestamp) AS gap_end
      FROM k)
SELECT stream_id, gap_start, gap_end,
       (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds
FROM n
WHERE gap_end IS NOT NULL AND (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 > 15
"""
