"""What happened during spans of time: broadcasts, memberships and chat lined up with the video.

A span covers ``[start_us, end_us)``, or everything from its start on while
``end_us`` is null.  Its frames are never paired with it.  Each stream's
frames get running totals instead, and a span takes the difference between
the totals at its two ends, so ten thousand viewers of one stream cost ten
thousand rows, not ten thousand times its frames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidpulse.functions.exprs import floor_div, micros
from vidpulse.operators import sequence as seq
from vidpulse.operators.frames import scalar
from vidpulse.operators.viewers import NEVER_US, next_opening, peak_concurrent_viewers

HOUR_US = 3_600_000_000
FREEZE_US = 5_000_000


def as_of(probes: DataFrame, at: str, states: DataFrame, out: str, inclusive: bool = True,
          block_us: int = HOUR_US) -> DataFrame:
    """Add ``out``: the largest ``state`` of the same stream up to each probe's time ``at``.

    ``states`` has ``stream_id, at_us, state``.  A state that starts with its
    own time, or with a running total, makes the largest one the newest.
    Without ``inclusive`` a state at the probe's very time does not count.
    """
    asked = probes.select("stream_id", F.col(at).alias("_at"), F.lit(1 if inclusive else -1).alias("_kind"),
                          F.struct(*probes.columns).alias("_row"),
                          F.lit(None).cast(states.schema["state"].dataType).alias("_state"))
    known = states.select("stream_id", F.col("at_us").alias("_at"), F.lit(0).alias("_kind"),
                          F.lit(None).cast(asked.schema["_row"].dataType).alias("_row"), F.col("state").alias("_state"))
    found = seq.running_agg(asked.unionByName(known), ["stream_id"], ["_at", "_kind"], "_state",
                            floor_div(F.col("_at"), block_us), out, "max")
    return found.filter(F.col("_row").isNotNull()).select("_row.*", out)


def measure_spans(points: DataFrame, spans: DataFrame, pause_us: int = FREEZE_US) -> DataFrame:
    """``spans`` with what the ``points`` of their stream did in them.

    ``points`` has ``stream_id, at_us, latency_us``.  Added are ``points``
    and ``latency_us`` (number and sum), ``first_us`` and ``last_us`` (null
    without points), ``pauses`` and ``paused_us`` (consecutive points more
    than ``pause_us`` apart).  Every span keeps its row.
    """
    moments = (points.filter(F.col("stream_id").isNotNull() & F.col("at_us").isNotNull())
               .groupBy("stream_id", "at_us").agg(F.count(F.lit(1)).alias("n"), F.sum("latency_us").alias("latency_us")))
    # A row ahead of each stream's first moment, so that a span that starts before it finds it as the next one.
    ahead = moments.select("stream_id").distinct().select(
        "stream_id", *(F.lit(v).cast("bigint").alias(c) for c, v in (("at_us", None), ("n", 0), ("latency_us", 0))))
    block = floor_div(F.col("at_us"), HOUR_US)
    nexts = seq.with_neighbour(moments.unionByName(ahead), ["stream_id"], ["at_us"], block, ["at_us"], "next")
    gap = F.col("next_at_us") - F.col("at_us")
    nexts = nexts.withColumn("pause_us", F.when(gap > pause_us, gap).otherwise(F.lit(0)).cast("bigint"))
    totals = seq.running_sums(nexts, ["stream_id"], ["at_us"], {
        "points": F.col("n"), "latency": F.col("latency_us"),
        "pauses": (F.col("pause_us") > 0).cast("bigint"), "paused": F.col("pause_us")}, block)
    states = totals.select("stream_id", "at_us", F.struct(
        "points", "latency", "pauses", "paused", "pause_us", "at_us", "next_at_us").alias("state"))

    ends = F.array(F.struct(F.lit(False).alias("is_end"), F.col("start_us").alias("at")),
                   F.struct(F.lit(True).alias("is_end"), F.coalesce("end_us", F.lit(NEVER_US)).alias("at")))
    probes = spans.select("stream_id", F.struct(*spans.columns).alias("span"), F.inline(ends))
    read = as_of(probes, "at", states, "state", inclusive=False).groupBy("span").agg(
        F.max(F.when(~F.col("is_end"), F.col("state"))).alias("a"), F.max(F.when(F.col("is_end"), F.col("state"))).alias("b"))
    held = F.coalesce(F.col("b.points") - F.col("a.points"), F.lit(0))
    read = read.withColumn("points", F.greatest(held, F.lit(0)).cast("bigint"))
    some = F.col("points") > 0
    # The pause after a span's last point ends outside the span.
    pauses = F.col("b.pauses") - (F.col("b.pause_us") > 0).cast("bigint") - F.col("a.pauses")
    paused = F.col("b.paused") - F.col("b.pause_us") - F.col("a.paused")
    return read.select(
        "span.*", "points", F.when(some, F.col("b.latency") - F.col("a.latency")).alias("latency_us"),
        F.when(some, F.col("a.next_at_us")).alias("first_us"), F.when(some, F.col("b.at_us")).alias("last_us"),
        F.when(some, pauses).otherwise(F.lit(0)).alias("pauses"), F.when(some, paused).otherwise(F.lit(0)).alias("paused_us"))


def _frame_points(frames: DataFrame) -> DataFrame:
    received = micros("received_at")
    return frames.select("stream_id", received.alias("at_us"), (received - micros("sent_at")).alias("latency_us"))


def _mean_ms() -> F.Column:
    return F.when(F.col("points") > 0, F.col("latency_us") / F.col("points") / F.lit(1000.0))


def viewer_experience(frames: DataFrame, presence: DataFrame) -> DataFrame:
    """What each membership got: wait for the first picture, frames, latency and freezes.

    The picture also freezes from the last frame to the end of the
    membership; an open one ends with the newest frame of the whole log.
    """
    newest = F.lit(scalar(frames, F.max(micros("received_at")))).cast("bigint")
    spans = presence.select("stream_id", "sid", "join_seq", micros("joined_at").alias("start_us"), micros("left_at").alias("end_us"))
    seen = measure_spans(_frame_points(frames), spans)
    tail = F.coalesce(F.col("end_us"), newest) - F.col("last_us")
    tail = F.when(tail > FREEZE_US, tail).otherwise(F.lit(0))
    return seen.select(
        "stream_id", "sid", "join_seq", F.col("points").alias("frames"),
        ((F.col("first_us") - F.col("start_us")) / F.lit(1000.0)).alias("first_frame_ms"), _mean_ms().alias("avg_latency_ms"),
        (F.col("pauses") + (tail > 0).cast("bigint")).alias("freezes"), ((F.col("paused_us") + tail) / F.lit(1000.0)).alias("frozen_ms"))


def _audiences(sessions: DataFrame, presence: DataFrame) -> DataFrame:
    """``session, sid, joined_at, left_at`` for each membership that shares an instant with a session of its stream.

    Both are cut into hours and joined on stream and hour.  A pair counts in
    the first hour that both touch, so it is found once.
    """
    latest = max((t for t in (scalar(sessions, F.max(F.greatest("start_us", "end_us"))),
                              scalar(presence, F.max(F.greatest(micros("joined_at"), micros("left_at"))))) if t is not None), default=0)

    def hours(rows: DataFrame, start: str, end: str, first: str) -> DataFrame:
        last = F.coalesce(F.col(end) - 1, F.lit(latest))
        return (rows.filter(F.col(start) <= last).withColumn(first, floor_div(F.col(start), HOUR_US))
                .withColumn("hour", F.explode(F.sequence(F.col(first), floor_div(last, HOUR_US)))))

    shows = hours(sessions.select("stream_id", F.struct("producer_id", "started_seq").alias("session"), "start_us", "end_us"),
                  "start_us", "end_us", "first_s")
    members = hours(presence.select("stream_id", "sid", micros("joined_at").alias("join_us"), micros("left_at").alias("left_us")),
                    "join_us", "left_us", "first_m")
    both = shows.join(members, ["stream_id", "hour"]).filter(F.col("hour") == F.greatest("first_s", "first_m"))
    shared = ((F.col("left_us").isNull() | (F.col("left_us") > F.col("start_us")))
              & (F.col("end_us").isNull() | (F.col("end_us") > F.col("join_us"))))
    return both.filter(shared).select("session", "sid", F.timestamp_micros(F.greatest("start_us", "join_us")).alias("joined_at"),
                                      F.timestamp_micros("left_us").alias("left_at"))


def broadcast_report(sessions: DataFrame, frames: DataFrame, presence: DataFrame, chat: DataFrame) -> DataFrame:
    """Each broadcast with its frames, latency, stalls, audience and chat messages.

    ``sessions`` are those of the control log, ``chat`` the stored form of
    chat rows.  Sessions of one stream that overlap each count what they share.
    """
    shows = sessions.select("producer_id", "started_seq", "stream_id", "started_at", "ended_at",
                            micros("started_at").alias("start_us"), micros("ended_at").alias("end_us"))
    shown = measure_spans(_frame_points(frames), shows).select(
        *shows.columns, F.col("points").alias("frames"), _mean_ms().alias("avg_latency_ms"), F.col("pauses").alias("stalls"))
    messages = chat.select("stream_id", micros("timestamp").alias("at_us"), F.lit(0).cast("bigint").alias("latency_us"))
    told = measure_spans(messages, shown).withColumnRenamed("points", "chat_messages")
    audiences = _audiences(shows, presence)
    viewers = audiences.groupBy("session").agg(F.count_distinct("sid").alias("viewers"))
    peaks = peak_concurrent_viewers(audiences.withColumnRenamed("session", "stream_id")).select(
        F.col("stream_id").alias("session"), "peak_viewers")
    return (told.withColumn("session", F.struct("producer_id", "started_seq"))
            .join(viewers, "session", "left").join(peaks, "session", "left")
            .select("producer_id", "started_seq", "stream_id", "started_at", "ended_at", "frames", "avg_latency_ms", "stalls",
                    F.coalesce("viewers", F.lit(0)).cast("bigint").alias("viewers"),
                    F.coalesce("peak_viewers", F.lit(0)).cast("bigint").alias("peak_viewers"), "chat_messages"))


def chat_video_sync(chat: DataFrame, frames: DataFrame) -> DataFrame:
    """Each chat message with the frame that its stream was showing when it was sent."""
    shown = frames.filter(F.col("stream_id").isNotNull() & F.col("received_at").isNotNull()).select(
        "stream_id", micros("received_at").alias("at_us"),
        F.struct(micros("received_at").alias("at"), "offset", "partition").alias("state"))
    sent = chat.select("kafka_partition", "kafka_offset", "stream_id", "timestamp", micros("timestamp").alias("sent_us"))
    return as_of(sent, "sent_us", shown, "frame").select(
        "kafka_partition", "kafka_offset", "stream_id", "timestamp", F.col("frame.partition").alias("frame_partition"),
        F.col("frame.offset").alias("frame_offset"), ((F.col("sent_us") - F.col("frame.at")) / F.lit(1000.0)).alias("frame_age_ms"))


def global_viewer_gate(frames: DataFrame, presence: DataFrame) -> DataFrame:
    """When each frame is taken if frames wait while nobody watches any stream.

    All streams share the gate, so their memberships are merged into the few
    spans in which it is open, and each frame is held against those.
    """
    columns = ["partition", "offset", "stream_id", "received_at"]
    taken = next_opening(frames.select(*columns), "received_at", presence, "taken")
    return taken.select(*columns, F.timestamp_micros("taken").alias("taken_at"),
                        ((F.col("taken") - micros("received_at")) / F.lit(1000.0)).alias("waited_ms"))
