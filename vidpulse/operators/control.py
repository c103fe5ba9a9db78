"""Producer operators: broadcast sessions folded from start, stop and fail requests.

A producer runs one stream at a time.  A start while idle opens a session;
a start while active is refused; a stop ends it cleanly, a fail with an
error; a stop or fail while idle does nothing.  So a producer is active
exactly when its previous event was a start, and the fold needs only the
previous action plus a running count of opened sessions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidpulse.functions.exprs import floor_div, micros, seconds_between
from vidpulse.operators import sequence as seq

UNEXPECTED_END = "Stream ended unexpectedly"
SEQ_BLOCK = 1_000_000
MINUTE_US = 60_000_000
DAY_US = 86_400_000_000


def broadcast_sessions(control_events: DataFrame) -> DataFrame:
    """One row per session with its end and refused starts; open sessions have null ends."""
    ev = control_events.dropDuplicates(["seq"])
    blk = floor_div(F.col("seq"), SEQ_BLOCK)
    ev = seq.with_neighbour(ev, ["producer_id"], ["seq"], blk, ["action"], "prev")
    was_active = F.coalesce(F.col("prev_action") == "start", F.lit(False))
    is_start = F.col("action") == "start"
    ev = ev.withColumn("_opens", is_start & ~was_active)
    ev = seq.running_sum(ev, ["producer_id"], ["seq"], F.col("_opens").cast("bigint"), blk, "_session")
    ev = ev.filter(F.col("_session") > 0)
    ends = (F.col("action") != "start") & was_active
    per = ev.groupBy("producer_id", "_session").agg(
        F.min(F.when(F.col("_opens"), F.struct("seq", "stream_id", "event_time"))).alias("o"),
        F.min(F.when(ends, F.struct("seq", "event_time", "action"))).alias("e"),
        F.count_if(is_start & was_active).alias("refused_starts"))
    return per.select(
        "producer_id", F.col("o.seq").alias("started_seq"), F.col("o.stream_id").alias("stream_id"),
        F.col("o.event_time").alias("started_at"), F.col("e.event_time").alias("ended_at"),
        F.col("e.action").alias("end_action"),
        F.when(F.col("e.action") == "fail", F.lit(UNEXPECTED_END)).alias("error"),
        F.col("refused_starts").cast("int"))


def current_stream_status(control_events: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per producer: broadcasting or not, and on which stream; ``error`` is always null."""
    producers = control_events.select("producer_id").distinct()
    open_ = sessions.filter(F.col("ended_at").isNull()).select(
        F.col("producer_id").alias("_p"), F.col("stream_id").alias("_s"))
    j = producers.join(open_, producers["producer_id"] == open_["_p"], "left")
    return j.select("producer_id", F.col("_p").isNotNull().alias("active"), F.col("_s").alias("stream_id"),
                    F.lit(None).cast("string").alias("error"))


def stream_uptime(sessions: DataFrame) -> DataFrame:
    """Sessions, failures, open sessions, broadcast seconds and refused starts per producer and stream."""
    return sessions.groupBy("producer_id", "stream_id").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_if(F.col("end_action") == "fail").alias("failures"),
        F.count_if(F.col("ended_at").isNull()).alias("open_sessions"),
        F.sum(seconds_between("ended_at", "started_at")).alias("broadcast_seconds"),
        F.sum("refused_starts").cast("bigint").alias("refused_starts"))


def _ceil_minute(c: str) -> F.Column:
    return floor_div(micros(c) + F.lit(MINUTE_US - 1), MINUTE_US) * F.lit(MINUTE_US)


def concurrent_streams(control_events: DataFrame, sessions: DataFrame) -> DataFrame:
    """Producers broadcasting at the start of every minute of the control log.

    A session counts at minute ``m`` when ``started_at <= m`` and it has not
    ended by ``m``.  Each start (+1) and end (-1) moves to the first minute
    boundary at or after it; a running sum over minutes gives the count.
    """
    spark = sessions.sparkSession
    first = sessions.agg(F.min(micros("started_at")).alias("v")).first()["v"]
    last = control_events.agg(F.max(micros("event_time")).alias("v")).first()["v"]
    if first is None or last is None:
        return spark.createDataFrame([], "minute_start timestamp, active_producers bigint")
    lo, hi = first - first % MINUTE_US, last - last % MINUTE_US
    minutes = spark.range(0, (hi - lo) // MINUTE_US + 1).select(
        F.timestamp_micros(F.lit(lo) + F.col("id") * F.lit(MINUTE_US)).alias("minute_start"))
    starts = sessions.select(_ceil_minute("started_at").alias("_m"), F.lit(1).alias("_d"))
    ends = sessions.filter(F.col("ended_at").isNotNull()).select(_ceil_minute("ended_at").alias("_m"),
                                                                 F.lit(-1).alias("_d"))
    deltas = starts.unionByName(ends).groupBy("_m").agg(F.sum("_d").cast("bigint").alias("_net"))
    probes = minutes.select(micros("minute_start").alias("_m"), F.lit(0).cast("bigint").alias("_net"),
                            "minute_start")
    both = probes.unionByName(deltas.withColumn("minute_start", F.lit(None).cast("timestamp")))
    both = both.withColumn("_g", F.lit(0))
    # Deltas of a minute sort before its probe.
    counted = seq.running_sum(both, ["_g"], ["_m", F.col("minute_start").isNotNull()], F.col("_net"),
                              floor_div(F.col("_m"), DAY_US), "active_producers")
    return counted.filter(F.col("minute_start").isNotNull()).select("minute_start", "active_producers")


# Reference SQL (DuckDB) for broadcast sessions.
SESSIONS_SQL = """
WITH ev AS (SELECT DISTINCT * FROM control_events),
l AS (SELECT *, coalesce(lag(action) OVER (PARTITION BY producer_id ORDER BY seq) = 'start', false) AS was_active
      FROM ev),
o AS (SELECT *, action = 'start' AND NOT was_active AS opens FROM l),
n AS (SELECT *, sum(CASE WHEN opens THEN 1 ELSE 0 END)
                OVER (PARTITION BY producer_id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS session FROM o)
SELECT producer_id,
       min(seq) FILTER (WHERE opens) AS started_seq,
       arg_min(stream_id, seq) FILTER (WHERE opens) AS stream_id,
       min(event_time) FILTER (WHERE opens) AS started_at,
       min(event_time) FILTER (WHERE action <> 'start' AND was_active) AS ended_at,
       arg_min(action, seq) FILTER (WHERE action <> 'start' AND was_active) AS end_action,
       CASE WHEN arg_min(action, seq) FILTER (WHERE action <> 'start' AND was_active) = 'fail'
            THEN 'Stream ended unexpectedly' END AS error,
       CAST(count(*) FILTER (WHERE action = 'start' AND was_active) AS INTEGER) AS refused_starts
FROM n WHERE session > 0
GROUP BY producer_id, session
"""

STREAM_UPTIME_SQL = """
WITH s AS (""" + SESSIONS_SQL + """)
SELECT producer_id, stream_id, count(*) AS sessions,
       count(*) FILTER (WHERE end_action = 'fail') AS failures,
       count(*) FILTER (WHERE ended_at IS NULL) AS open_sessions,
       sum((epoch_us(ended_at) - epoch_us(started_at)) / 1e6) AS broadcast_seconds,
       CAST(sum(refused_starts) AS BIGINT) AS refused_starts
FROM s GROUP BY producer_id, stream_id
"""

CURRENT_STATUS_SQL = """
WITH s AS (""" + SESSIONS_SQL + """),
p AS (SELECT DISTINCT producer_id FROM control_events)
SELECT p.producer_id, o.producer_id IS NOT NULL AS active, o.stream_id, CAST(NULL AS VARCHAR) AS error
FROM p LEFT JOIN (SELECT producer_id, stream_id FROM s WHERE ended_at IS NULL) o ON o.producer_id = p.producer_id
"""

CONCURRENT_STREAMS_SQL = """
WITH s AS (""" + SESSIONS_SQL + """),
b AS (SELECT time_bucket(INTERVAL 1 MINUTE, (SELECT min(started_at) FROM s)) AS lo,
             time_bucket(INTERVAL 1 MINUTE, (SELECT max(event_time) FROM control_events)) AS hi),
m AS (SELECT unnest(generate_series(lo, hi, INTERVAL 1 MINUTE)) AS minute_start FROM b)
SELECT minute_start,
       (SELECT count(*) FROM s WHERE s.started_at <= m.minute_start
                                 AND (s.ended_at IS NULL OR s.ended_at > m.minute_start)) AS active_producers
FROM m
"""
