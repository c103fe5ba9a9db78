"""Viewer operators: presence intervals and everything counted from them.

Presence is rebuilt from the socket log: a session is in stream ``s`` from
its first join of ``s`` until its next disconnect (a disconnect names no
stream and ends every membership of the session).

Counting viewers at an instant never needs an interval join: memberships
become +1/-1 events, probes (frames, metric ticks) are unioned in, and a
running sum per stream in time order reads off the count at each probe.
Only :func:`room_deliveries`, whose output is one row per frame and viewer,
joins frames to memberships, on (stream, minute) buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vidpulse.functions.exprs import floor_div, micros, seconds_between, utc_day, utc_hour
from vidpulse.operators import sequence as seq
from vidpulse.session import materialize

SEQ_BLOCK = 1_000_000
HOUR_US = 3_600_000_000
MINUTE_US = 60_000_000
#: Later than any time of a log.
NEVER_US = 1 << 62


def _events(viewer_events: DataFrame) -> DataFrame:
    """Distinct events with ``_span``: disconnects of the session up to and including this event."""
    ev = viewer_events.dropDuplicates(["seq"])
    is_disc = (F.col("action") == "disconnect").cast("bigint")
    return materialize(seq.running_sum(ev, ["sid"], ["seq"], is_disc, floor_div(F.col("seq"), SEQ_BLOCK), "_span"), "viewer-events")


def _valid_join() -> F.Column:
    return (F.col("action") == "join") & F.col("stream_id").isNotNull() & (F.col("stream_id") != "")


def _joins(ev: DataFrame) -> DataFrame:
    """Valid joins, flagged ``_opens`` when the join starts a membership."""
    joins = ev.filter(_valid_join())
    w = Window.partitionBy("sid", "_span", "stream_id")
    return joins.withColumn("_opens", F.col("seq") == F.min("seq").over(w))


def _memberships(ev: DataFrame) -> DataFrame:
    opening = _joins(ev).filter(F.col("_opens")).select(
        "stream_id", "sid", F.col("event_time").alias("joined_at"), F.col("seq").alias("join_seq"), "_span")
    discs = ev.filter(F.col("action") == "disconnect").select(
        F.col("sid").alias("_dsid"), F.col("_span").alias("_drank"),
        F.col("event_time").alias("left_at"), F.col("seq").alias("left_seq"))
    j = opening.join(discs, (opening["sid"] == discs["_dsid"]) & (opening["_span"] + 1 == discs["_drank"]), "left")
    return j.select("stream_id", "sid", "joined_at", "left_at", "join_seq", "left_seq")


def viewer_presence(viewer_events: DataFrame, with_left_seq: bool = False) -> DataFrame:
    """Membership intervals ``[joined_at, left_at)`` per stream and session; open ones have null ``left_at``."""
    m = _memberships(_events(viewer_events))
    return m if with_left_seq else m.drop("left_seq")


def viewer_count_timeline(viewer_events: DataFrame) -> DataFrame:
    """The count announced after each valid join (repeats too) and for each stream a disconnect leaves."""
    ev = _events(viewer_events)
    joins = _joins(ev).select("seq", "event_time", "stream_id",
                              F.when(F.col("_opens"), 1).otherwise(0).cast("bigint").alias("_d"))
    leaves = _memberships(ev).filter(F.col("left_seq").isNotNull()).select(
        F.col("left_seq").alias("seq"), F.col("left_at").alias("event_time"), "stream_id",
        F.lit(-1).cast("bigint").alias("_d"))
    both = joins.unionByName(leaves)
    counted = seq.running_sum(both, ["stream_id"], ["seq"], F.col("_d"), floor_div(F.col("seq"), SEQ_BLOCK),
                              "viewer_count")
    return counted.select("seq", "event_time", "stream_id", F.col("viewer_count").cast("int").alias("viewer_count"))


def current_viewers(presence: DataFrame) -> DataFrame:
    """Distinct sessions still watching each stream; streams everyone left show 0."""
    return presence.groupBy("stream_id").agg(
        F.count_distinct(F.when(F.col("left_at").isNull(), F.col("sid"))).alias("viewers"))


def active_at(probes: DataFrame, time_col: str, presence: DataFrame, out: str,
              start_inclusive: bool = True) -> DataFrame:
    """Add ``out`` = memberships of the probe's stream active at ``probes[time_col]``.

    ``start_inclusive=True`` counts ``joined_at <= t < left_at``;
    ``False`` counts ``joined_at < t <= left_at``.  Open memberships never end.
    """
    starts = presence.select("stream_id", micros("joined_at").alias("_t"), F.lit(1).cast("bigint").alias("_d"))
    ends = presence.filter(F.col("left_at").isNotNull()).select(
        "stream_id", micros("left_at").alias("_t"), F.lit(-1).cast("bigint").alias("_d"))
    # At equal times, events sort before probes when a start counts at t.
    ev_kind, probe_kind = (0, 1) if start_inclusive else (1, 0)
    payload = [c for c in probes.columns if c != "stream_id"]
    p = probes.select("stream_id", *payload, micros(time_col).alias("_t"),
                      F.lit(0).cast("bigint").alias("_d"), F.lit(probe_kind).alias("_k"),
                      F.lit(True).alias("_probe"))
    e = starts.unionByName(ends).withColumn("_k", F.lit(ev_kind)).withColumn("_probe", F.lit(False))
    for c in payload:
        e = e.withColumn(c, F.lit(None).cast(probes.schema[c].dataType))
    both = p.unionByName(e)
    counted = seq.running_sum(both, ["stream_id"], ["_t", "_k"], F.col("_d"), F.floor(F.col("_t") / HOUR_US),
                              out)
    return counted.filter(F.col("_probe")).drop("_t", "_d", "_k", "_probe")


def viewers_as_of(rows: DataFrame, presence: DataFrame) -> DataFrame:
    """Viewer count of each metric record's stream at its instant (joined before it, not yet left)."""
    probes = rows.select("stream_id", "metrics_timestamp", F.col("viewer_count").alias("reported"))
    counted = active_at(probes, "metrics_timestamp", presence, "viewers", start_inclusive=False)
    return counted.select("stream_id", "metrics_timestamp", "reported", F.col("viewers").cast("bigint"))


def open_spans(presence: DataFrame) -> DataFrame:
    """Disjoint spans ``start_us, end_us`` in which someone watches some stream; the last may have no end.

    A membership opens a span if all that began before it have ended.
    Memberships are compared in blocks of a minute, and only the few that
    open a span are lined up as a whole.
    """
    watched = presence.filter(F.col("left_at").isNull() | (F.col("left_at") > F.col("joined_at")))
    ends = (watched.select(micros("joined_at").alias("start_us"), F.coalesce(micros("left_at"), F.lit(NEVER_US)).alias("until"))
            .groupBy("start_us").agg(F.max("until").alias("until")))
    held = materialize(seq.running_agg(ends, [], ["start_us"], "until", floor_div(F.col("start_us"), MINUTE_US), "open_until", "max"), "watched")
    before = seq.with_neighbour(held.select("start_us", "open_until"), [], ["start_us"], floor_div(F.col("start_us"), MINUTE_US), ["open_until"], "prev")
    opening = before.filter(F.col("prev_open_until").isNull() | (F.col("start_us") > F.col("prev_open_until")))
    latest = held.agg(F.max("until")).first()[0]
    end = F.coalesce(F.lead("prev_open_until").over(Window.orderBy("start_us")), F.lit(latest).cast("bigint"))
    return opening.select("start_us", end.alias("end_us"))


def next_opening(items: DataFrame, time_col: str, presence: DataFrame, out: str) -> DataFrame:
    """Add ``out``: the earliest time (microseconds) at or after ``time_col`` when anyone watches any stream, or null.

    Each span answers for the time since the one before it.  Those answers,
    cut into hours, are few and written as a table, so that Spark knows their
    size when it chooses whether to broadcast them.
    """
    t = micros(time_col)
    low, high = items.agg(F.min(t), F.max(t)).first()
    if low is None:
        return items.withColumn(out, F.lit(None).cast("bigint"))
    since = F.coalesce(F.lag("end_us").over(Window.orderBy("start_us")), F.lit(low))
    answers = open_spans(presence).select("start_us", "end_us", F.greatest(since, F.lit(low)).alias("since_us"))
    last = F.least(F.col("end_us") - 1, F.lit(high))
    hours = answers.filter(F.col("since_us") <= last).withColumn(
        "_hour", F.explode(F.sequence(floor_div(F.col("since_us"), HOUR_US), floor_div(last, HOUR_US))))
    hours = materialize(hours, "openings")
    asked = items.withColumn("_t", t).withColumn("_hour", floor_div(F.col("_t"), HOUR_US))
    found = asked.join(hours, (asked["_hour"] == hours["_hour"]) & (F.col("since_us") <= F.col("_t")) & (F.col("_t") < F.col("end_us")), "left")
    return found.select(*items.columns, F.greatest("start_us", F.when(F.col("start_us").isNotNull(), F.col("_t"))).alias(out))


def watched_frames(frames: DataFrame, presence: DataFrame, scope: str = "stream") -> DataFrame:
    """Frames that arrive while their stream, or with ``scope="any"`` any stream, has a viewer."""
    columns = ["partition", "offset", "stream_id", "received_at"]
    if scope == "any":
        opened = next_opening(frames.select(*columns), "received_at", presence, "_open")
        return opened.filter(F.col("_open") == micros("received_at")).select(*columns)
    counted = active_at(frames.select(*columns), "received_at", presence, "_viewers")
    return counted.filter(F.col("_viewers") > 0).select(*columns)


def delivery_volume(frames: DataFrame, presence: DataFrame) -> DataFrame:
    """Deliveries, frames and bytes per stream and hour, from viewer counts at each frame."""
    probes = frames.select("stream_id", "partition", "offset", "received_at", "frame_bytes")
    counted = active_at(probes, "received_at", presence, "_viewers").filter(F.col("_viewers") > 0)
    per = counted.groupBy("stream_id", utc_hour("received_at").alias("hour_start")).agg(
        F.sum("_viewers").cast("bigint").alias("deliveries"),
        F.count(F.lit(1)).alias("frames"),
        F.sum(F.col("frame_bytes") * F.col("_viewers")).cast("bigint").alias("bytes"))
    return per


def room_deliveries(frames: DataFrame, presence: DataFrame, bucket_us: int = MINUTE_US) -> DataFrame:
    """One row per frame and per viewer in that stream's room when the frame arrives."""
    f = frames.select("partition", "offset", "stream_id", "received_at", "frame_bytes")
    return deliveries(f, "received_at", presence, bucket_us).select(
        "partition", "offset", "stream_id", "sid", "received_at", "frame_bytes")


def deliveries(items: DataFrame, time_col: str, presence: DataFrame, bucket_us: int = MINUTE_US) -> DataFrame:
    """Pair each item (frame, chat message) with every session in its stream's room at ``time_col``.

    Memberships are clipped to the time range of their stream's items and
    expanded into ``bucket_us`` time buckets, then equi-joined with items on
    (stream, bucket) and range-tested (``joined_at <= t < left_at``).  The
    output is items times viewers, which no plan can avoid.  A merge join
    returns all rows of an item together, so that written results hold its
    text about once instead of once per viewer.
    """
    f = items.withColumn("_t", micros(time_col))
    span = f.groupBy("stream_id").agg(F.min("_t").alias("_lo"), F.max("_t").alias("_hi"))
    m = presence.select("stream_id", "sid", micros("joined_at").alias("_j"),
                        micros("left_at").alias("_l")).join(span, "stream_id")
    lo = F.greatest(F.col("_j"), F.col("_lo"))
    hi = F.least(F.coalesce(F.col("_l") - 1, F.col("_hi")), F.col("_hi"))
    m = m.filter(lo <= hi).withColumn(
        "_b", F.explode(F.sequence(floor_div(lo, bucket_us), floor_div(hi, bucket_us))))
    fb = f.withColumn("_b", floor_div(F.col("_t"), bucket_us))
    m = m.select(F.col("stream_id").alias("_s"), "sid", "_j", "_l", F.col("_b").alias("_mb"))
    j = fb.join(m.hint("merge"), (fb["stream_id"] == m["_s"]) & (fb["_b"] == m["_mb"]))
    j = j.filter((F.col("_j") <= F.col("_t")) & (F.col("_l").isNull() | (F.col("_t") < F.col("_l"))))
    return j.drop("_s", "_j", "_l", "_mb", "_b", "_t")


def peak_concurrent_viewers(presence: DataFrame) -> DataFrame:
    """Each stream's largest audience at any instant and the earliest instant it is reached."""
    starts = presence.select("stream_id", micros("joined_at").alias("_t"), F.lit(1).alias("_d"))
    ends = presence.filter(F.col("left_at").isNotNull()).select(
        "stream_id", micros("left_at").alias("_t"), F.lit(-1).alias("_d"))
    net = starts.unionByName(ends).groupBy("stream_id", "_t").agg(F.sum("_d").cast("bigint").alias("_net"))
    aud = seq.running_sum(net, ["stream_id"], ["_t"], F.col("_net"), F.floor(F.col("_t") / HOUR_US), "_aud")
    best = aud.groupBy("stream_id").agg(F.max(F.struct(F.col("_aud"), (-F.col("_t")).alias("_nt"))).alias("b"))
    return best.select("stream_id", F.col("b._aud").alias("peak_viewers"),
                       F.timestamp_micros(-F.col("b._nt")).alias("peak_at"))


def watch_time(presence: DataFrame) -> DataFrame:
    """Sessions, memberships, open memberships and closed watch seconds per stream."""
    return presence.groupBy("stream_id").agg(
        F.count_distinct("sid").alias("sessions"),
        F.count(F.lit(1)).alias("memberships"),
        F.count_if(F.col("left_at").isNull()).alias("open_memberships"),
        F.sum(F.when(F.col("left_at").isNotNull(), seconds_between("left_at", "joined_at"))).alias("watch_seconds"))


def approx_distinct_viewers(viewer_events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct joining sessions per stream and UTC day (HyperLogLog++)."""
    joins = viewer_events.filter(_valid_join())
    return joins.groupBy("stream_id", utc_day("event_time").alias("day")).agg(
        F.approx_count_distinct("sid", rsd).alias("approx_viewers"))


def presence_hours(presence: DataFrame, as_of_col: str = "as_of") -> DataFrame:
    """Membership hours per stream, open memberships ending at ``as_of_col``."""
    end = F.coalesce(F.col("left_at"), F.col(as_of_col))
    return presence.groupBy("stream_id").agg(
        F.sum(seconds_between(end, "joined_at") / F.lit(3600.0)).alias("viewer_hours"))


def first_join(presence: DataFrame) -> DataFrame:
    """Each stream's earliest membership start."""
    return presence.groupBy("stream_id").agg(F.min("joined_at").alias("first_join"))


# Reference SQL (DuckDB) for presence and the reports built on it.
PRESENCE_SQL = """
WITH ev AS (SELECT DISTINCT * FROM viewer_events),
s AS (SELECT *, sum(CASE WHEN action = 'disconnect' THEN 1 ELSE 0 END)
                OVER (PARTITION BY sid ORDER BY seq ROWS UNBOUNDED PRECEDING) AS span FROM ev),
j AS (SELECT sid, span, stream_id, min(seq) AS join_seq, arg_min(event_time, seq) AS joined_at
      FROM s WHERE action = 'join' AND stream_id IS NOT NULL AND stream_id <> ''
      GROUP BY sid, span, stream_id),
d AS (SELECT sid, span, event_time FROM s WHERE action = 'disconnect')
SELECT j.stream_id, j.sid, j.joined_at, d.event_time AS left_at, j.join_seq
FROM j LEFT JOIN d ON d.sid = j.sid AND d.span = j.span + 1
"""

CURRENT_VIEWERS_SQL = """
WITH p AS (""" + PRESENCE_SQL + """)
SELECT stream_id, count(DISTINCT CASE WHEN left_at IS NULL THEN sid END) AS viewers FROM p GROUP BY stream_id
"""

WATCH_TIME_SQL = """
WITH p AS (""" + PRESENCE_SQL + """)
SELECT stream_id, count(DISTINCT sid) AS sessions, count(*) AS memberships,
       count(*) FILTER (WHERE left_at IS NULL) AS open_memberships,
       sum((epoch_us(left_at) - epoch_us(joined_at)) / 1e6) AS watch_seconds
FROM p GROUP BY stream_id
"""

TIMELINE_SQL = """
WITH ev AS (SELECT DISTINCT * FROM viewer_events),
s AS (SELECT *, sum(CASE WHEN action = 'disconnect' THEN 1 ELSE 0 END)
                OVER (PARTITION BY sid ORDER BY seq ROWS UNBOUNDED PRECEDING) AS span FROM ev),
j AS (SELECT seq, event_time, stream_id,
             CASE WHEN seq = min(seq) OVER (PARTITION BY sid, span, stream_id) THEN 1 ELSE 0 END AS d
      FROM s WHERE action = 'join' AND stream_id IS NOT NULL AND stream_id <> ''),
o AS (SELECT sid, span, stream_id FROM s WHERE action = 'join' AND stream_id IS NOT NULL AND stream_id <> ''
      GROUP BY ALL),
l AS (SELECT d.seq, d.event_time, o.stream_id, -1 AS d
      FROM o JOIN s d ON d.sid = o.sid AND d.action = 'disconnect' AND d.span = o.span + 1),
u AS (SELECT * FROM j UNION ALL SELECT * FROM l)
SELECT seq, event_time, stream_id,
       CAST(sum(d) OVER (PARTITION BY stream_id ORDER BY seq ROWS UNBOUNDED PRECEDING) AS INTEGER) AS viewer_count
FROM u
"""

PEAK_VIEWERS_SQL = """
WITH p AS (""" + PRESENCE_SQL + """),
d AS (SELECT stream_id, joined_at AS t, 1 AS d FROM p
      UNION ALL SELECT stream_id, left_at, -1 FROM p WHERE left_at IS NOT NULL),
n AS (SELECT stream_id, t, sum(d) AS net FROM d GROUP BY ALL),
a AS (SELECT stream_id, t, sum(net) OVER (PARTITION BY stream_id ORDER BY t ROWS UNBOUNDED PRECEDING) AS aud FROM n)
SELECT stream_id, CAST(max(aud) AS BIGINT) AS peak_viewers, arg_max(t, (aud, -epoch_us(t))) AS peak_at
FROM a GROUP BY stream_id
"""
