"""Live jobs over rooms: chat delivered to those present, and the operators' report by minute.

Both follow several logs at once, and any of them may be read ahead.  What a
job has read is kept beside its checkpoint, one folder per micro-batch, so a
batch repeated after a stop replaces its own output, and nothing is dropped
as late.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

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

from vidpulse.functions.exprs import floor_div
from vidpulse.functions.jsonrec import chat_classified
from vidpulse.operators import chat as ch
from vidpulse.session import work_dir
from vidpulse.sources.sinks import ensure_folder, table_exists, write_report
from vidpulse.sources.tables import read_stream
from vidpulse.streaming import live

MINUTE_US = 60_000_000
END_OF_TIME_US = 2 ** 62 // 1000


# ---- logs that the jobs follow -------------------------------------------------

def _presence_and_progress(key, pdfs: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """A session's membership rows, and a row without a stream that says how far its events go."""
    frames = [] if state.hasTimedOut else list(pdfs)
    yield from live._session_presence(key, iter(frames), state)
    if frames:
        newest = max(frame["event_time"].max() for frame in frames)
        columns = [f.name for f in live.PRESENCE_SCHEMA.fields]
        yield pd.DataFrame([(None, None, newest, None, None, None)], columns=columns)


def build_presence_log(events: DataFrame, delay: str = "1 hour") -> DataFrame:
    """Membership rows as in the live presence table, and per session how far its events go."""
    return events.withWatermark("event_time", delay).groupBy("sid").applyInPandasWithState(
        _presence_and_progress, live.PRESENCE_SCHEMA, live.PRESENCE_STATE, "append", GroupStateTimeout.EventTimeTimeout)


CHAT_LOG = StructType([
    StructField("partition", IntegerType()), StructField("offset", LongType()), StructField("log_time", TimestampType()),
    StructField("id", StringType()), StructField("stream_id", StringType()), StructField("sender", StringType()),
    StructField("text", StringType()),
])


def build_chat_log(records: DataFrame) -> DataFrame:
    """Every chat record with its append time; records that the live feed leaves out have no ``id``."""
    classified = chat_classified(records.select("partition", "offset", "log_time", "value"))
    fed = F.col("is_object") & F.col("stream_id").isNotNull() & (F.col("stream_id") != "")
    return classified.select("partition", "offset", "log_time", F.when(fed, F.concat_ws("-", "partition", "offset")).alias("id"),
                             *(F.when(fed, F.col(c)).alias(c) for c in ("stream_id", "sender", "text")))


def presence_sink(base: str) -> Callable[[DataFrame, int], None]:
    """Write memberships first and then how far the log was read, so nobody sees progress without what belongs to it."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            live.batch_sink(f"{base}/presence")(batch.where("join_seq is not null"), batch_id)
            read = batch.where("join_seq is null").agg(F.max("joined_at").alias("t")).where("t is not null")
            live.batch_sink(f"{base}/marks")(read.select(F.lit("viewers").alias("log"), "t"), batch_id)
        finally:
            batch.unpersist()

    return write


def _follow(spark: SparkSession, base: str, trigger: dict | None, files_per_trigger: int | None, **sources: str) -> list:
    """Start the queries that write the logs ``presence``, ``chat`` and ``frames`` under ``base``, each record once."""
    tables = {"presence": ("viewer_events", build_presence_log), "chat": ("chat_records", build_chat_log), "frames": ("video_records", live.build_frame_log)}
    queries = []
    ensure_folder(spark, f"{base}/marks")
    for log, source in sources.items():
        table, build = tables[log]
        ensure_folder(spark, f"{base}/{log}")
        sink = presence_sink(base) if log == "presence" else live.record_sink(f"{base}/{log}")
        queries.append(live.run_query(build(read_stream(spark, source, table, files_per_trigger)), sink,
                                      f"{base}/checkpoint-{log}", "append", trigger))
    return queries


def _earlier(batch: DataFrame, path: str, schema: StructType, batch_id: int) -> DataFrame:
    """What the batches of this query before ``batch_id`` wrote under ``path``."""
    spark, run = batch.sparkSession, f"{path}/{live.RUN_COL}={live.query_id(batch)}"
    with_batch = StructType([*schema.fields, StructField(live.BATCH_COL, LongType())])
    if not table_exists(spark, run):
        return spark.createDataFrame([], with_batch)
    return spark.read.schema(with_batch).parquet(run).where(F.col(live.BATCH_COL) < batch_id)


# ---- live chat deliveries -------------------------------------------------------

DELIVERIES = StructType([
    StructField("id", StringType()), StructField("sid", StringType()), StructField("stream_id", StringType()),
    StructField("sender", StringType()), StructField("text", StringType()), StructField("arrived_at", TimestampType()),
])
#: A message that waits for the viewer log, or, without an id, how far that log was read.
WAITING = StructType([*(f for f in CHAT_LOG.fields if f.name not in ("partition", "offset")), StructField("read_to", LongType())])


def delivery_sink(base: str) -> Callable[[DataFrame, int], None]:
    """Deliver each message once the viewer log has been read past its arrival.

    Until then nobody can say who is in the room.  Messages that are ahead of
    that log wait in a folder; one that comes far behind is delivered at once,
    from the membership history.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            earlier = _earlier(batch, f"{base}/waiting", WAITING, batch_id)
            before = earlier.agg(F.max("read_to")).first()[0] or 0
            read_to = max(before, batch.agg(F.max("read_to")).first()[0] or 0)
            new = batch.where("id is not null")
            due = F.unix_micros("log_time") < read_to
            mark = batch.sparkSession.range(1).select(F.lit(read_to).alias("read_to"))
            kept = new.where(~due).unionByName(mark, allowMissingColumns=True)
            kept.write.mode("overwrite").parquet(live.batch_folder(batch, f"{base}/waiting", batch_id))
            waited = earlier.where(F.col("id").isNotNull() & due & (F.unix_micros("log_time") >= before)).drop(live.BATCH_COL)
            messages = new.where(due).unionByName(waited).withColumn("timestamp", F.lit(None).cast("double"))
            sent = ch.chat_deliveries(messages, memberships(batch.sparkSession, f"{base}/presence"))
            live.batch_sink(f"{base}/deliveries")(sent.withColumnRenamed("log_time", "arrived_at").select(*DELIVERIES.names), batch_id)
        finally:
            batch.unpersist()

    return write


def memberships(spark: SparkSession, presence_log: str) -> DataFrame:
    """The presence table from its log: each membership, closed if a row says so."""
    rows = live.read_batches(spark, presence_log, live.PRESENCE_SCHEMA)
    return rows.groupBy("stream_id", "sid", "join_seq").agg(F.min("joined_at").alias("joined_at"), F.max("left_at").alias("left_at"))


def run_chat_deliveries(spark: SparkSession, chat_source: str, viewer_source: str, base: str, close: bool = False,
                        trigger: dict | None = None, files_per_trigger: int | None = None) -> list:
    """Chat and viewer logs to one delivery per message and session in its room, in ``<base>/deliveries``.

    The viewer log must come in order.  With ``close`` it has ended: messages
    after its last event are delivered too.  Returns all queries, so that a
    caller sees any of them fail.
    """
    queries = _follow(spark, base, trigger, files_per_trigger, presence=viewer_source, chat=chat_source)

    def run():
        messages = live.read_sink_stream(spark, f"{base}/chat", CHAT_LOG).where("id is not null").drop("partition", "offset")
        read_to = live.read_sink_stream(spark, f"{base}/marks", live.MARK_SCHEMA).select(F.unix_micros("t").alias("read_to"))
        return live.run_query(messages.unionByName(read_to, allowMissingColumns=True), delivery_sink(base),
                              f"{base}/checkpoint-deliveries", "append", trigger)

    queries.append(run())
    if close:
        live.mark_read(spark, f"{base}/marks", END_OF_TIME_US, "viewers")
        queries.append(run())
    return queries


def live_chat_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the chat and viewer logs; each message once for every session that was in its room."""
    base = work_dir(spark, "live-deliveries")
    run_chat_deliveries(spark, live.table_glob(tables_dir, "chat_records"), live.table_glob(tables_dir, "viewer_events"), base, close=True)
    return live.read_batches(spark, f"{base}/deliveries", DELIVERIES).drop(live.BATCH_COL)


# ---- the operators' report ------------------------------------------------------

REPORT = StructType([
    StructField("minute_start", TimestampType()), StructField("stream_id", StringType()), StructField("frames", LongType()),
    StructField("avg_latency_ms", DoubleType()), StructField("messages", LongType()), StructField("viewers", LongType()),
])
#: What one batch adds to a minute of a stream; ``newest`` is the last minute that any log has reached.
SUMS = StructType([
    StructField("minute", LongType()), StructField("stream_id", StringType()), StructField("frames", LongType()),
    StructField("latency", DoubleType()), StructField("messages", LongType()), StructField("joined", LongType()),
    StructField("newest", LongType()),
])


def _happenings(spark: SparkSession, base: str) -> DataFrame:
    """Frames, messages, joins and leaves as one stream of rows to add up; other records only move the clock."""
    def rows(log: DataFrame, time: str, counts: bool | F.Column = True, **values: F.Column) -> DataFrame:
        zero = {"frames": F.lit(0), "latency": F.lit(0.0), "messages": F.lit(0), "joined": F.lit(0)} | values
        return log.select(floor_div(F.unix_micros(time), MINUTE_US).alias("minute"), "stream_id",
                          *(v.cast(SUMS[c].dataType).alias(c) for c, v in zero.items()), F.lit(counts).alias("counts"))

    frames = live.read_sink_stream(spark, f"{base}/frames", live.FRAME_LOG)
    chat = live.read_sink_stream(spark, f"{base}/chat", CHAT_LOG)
    presence = live.read_sink_stream(spark, f"{base}/presence", live.PRESENCE_SCHEMA)
    left = F.col("left_at").isNotNull()
    moved = presence.withColumn("at", F.coalesce("left_at", "joined_at"))
    marks = live.read_sink_stream(spark, f"{base}/marks", live.MARK_SCHEMA).withColumn("stream_id", F.lit(None).cast("string"))
    return (rows(frames, "received_at", F.col("is_frame") == 1, frames=F.lit(1), latency=F.col("latency_ms"))
            .unionByName(rows(chat, "log_time", F.col("id").isNotNull(), messages=F.lit(1)))
            .unionByName(rows(moved, "at", joined=F.when(left, -1).otherwise(1)))
            .unionByName(rows(marks, "t", False)))


def minute_rows(sums: DataFrame, first: int, last: int) -> DataFrame:
    """The report from minute ``first`` to ``last``, from everything added up so far.

    Viewers at a minute's end are all who joined before it less those who
    left before it.  Between a stream's changes its audience stays, so those
    minutes are filled in.
    """
    at = F.greatest(F.col("minute"), F.lit(first - 1)).alias("minute")  # all that was before counts as the opening audience
    earlier = F.col("minute") < first
    now = lambda c: F.sum(F.when(~earlier, F.col(c))).alias(c)
    changes = sums.where(F.col("minute") <= last).groupBy(at, "stream_id").agg(now("frames"), now("latency"), now("messages"), F.sum("joined").alias("joined"))
    order = Window.partitionBy("stream_id").orderBy("minute")
    held = changes.select("*", F.sum("joined").over(order).alias("viewers"), F.lead("minute").over(order).alias("next"))
    until = F.when(F.col("viewers") > 0, F.coalesce(F.col("next") - 1, F.lit(last))).otherwise(F.col("minute"))
    each = held.withColumn("m", F.explode(F.sequence("minute", until))).where(F.col("m") >= first)
    here = lambda c: F.when(F.col("m") == F.col("minute"), F.col(c))
    rows = each.select(F.timestamp_micros(F.col("m") * MINUTE_US).alias("minute_start"), "stream_id", F.coalesce(here("frames"), F.lit(0)).alias("frames"),
                       F.when(here("frames") > 0, F.col("latency") / F.col("frames")).alias("avg_latency_ms"),
                       F.coalesce(here("messages"), F.lit(0)).alias("messages"), "viewers")
    return rows.where("frames > 0 or messages > 0 or viewers > 0")


def report_sink(base: str, printed: int = 100) -> Callable[[DataFrame, int], None]:
    """Add a batch to the sums, and store and print the rows of the report that it changes.

    A row that no longer belongs in the report, since someone left earlier
    than was known, is stored once more with zeros.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        counted = [F.sum(F.when(F.col("counts"), F.col(c))).alias(c) for c in ("frames", "latency", "messages", "joined")]
        added = batch.groupBy("minute", F.when(F.col("counts"), F.col("stream_id")).alias("stream_id"), "counts").agg(*counted)
        added = added.select(F.when(F.col("counts"), F.col("minute")).alias("minute"), "stream_id", "frames", "latency", "messages", "joined", F.col("minute").alias("newest"))
        own = live.batch_folder(batch, f"{base}/sums", batch_id)
        added.write.mode("overwrite").parquet(own)
        fresh = spark.read.schema(SUMS).parquet(own)
        low, newest = fresh.agg(F.min("minute"), F.max("newest")).first()
        if newest is None:
            return
        earlier = _earlier(batch, f"{base}/sums", SUMS, batch_id).drop(live.BATCH_COL)
        reached = earlier.agg(F.max("newest")).first()[0]
        last = max(newest, newest if reached is None else reached)
        first = min(m for m in (low, None if reached is None else reached + 1, last) if m is not None)
        rows = minute_rows(earlier.unionByName(fresh).where("minute is not null"), first, last)
        stored = _current(_earlier(batch, f"{base}/report", REPORT, batch_id).where(F.col("minute_start") >= F.timestamp_micros(F.lit(first * MINUTE_US))))
        gone = F.struct(F.lit(0).cast("long").alias("frames"), F.lit(None).cast("double").alias("avg_latency_ms"),
                        F.lit(0).cast("long").alias("messages"), F.lit(0).cast("long").alias("viewers"))
        sides = rows.withColumn("new", F.lit(True)).unionByName(stored.withColumn("new", F.lit(False)))
        values = F.struct("frames", "avg_latency_ms", "messages", "viewers")
        side = lambda new: F.max(F.when(F.col("new") == new, values))
        compared = sides.groupBy("minute_start", "stream_id").agg(F.coalesce(side(True), gone).alias("now"), side(False).alias("was"))
        changed = compared.where(~F.col("now").eqNullSafe(F.col("was"))).select("minute_start", "stream_id", "now.*")
        live.batch_sink(f"{base}/report")(changed, batch_id)
        shown = spark.read.schema(REPORT).parquet(live.batch_folder(batch, f"{base}/report", batch_id))
        write_report(shown.orderBy("minute_start", "stream_id"), printed)

    return write


def _current(versions: DataFrame) -> DataFrame:
    """Each row of the report as the latest batch left it."""
    values = F.struct("frames", "avg_latency_ms", "messages", "viewers")
    latest = versions.groupBy("minute_start", "stream_id").agg(F.max_by(values, live.BATCH_COL).alias("v"))
    return latest.select("minute_start", "stream_id", "v.*").where("frames > 0 or messages > 0 or viewers > 0")


def run_stream_report(spark: SparkSession, video_source: str, viewer_source: str, chat_source: str, base: str,
                      trigger: dict | None = None, files_per_trigger: int | None = None) -> list:
    """Picture, latency, audience and chat of every stream by minute, printed as it changes and kept in ``<base>/report``."""
    queries = _follow(spark, base, trigger, files_per_trigger, presence=viewer_source, chat=chat_source, frames=video_source)
    queries.append(live.run_query(_happenings(spark, base), report_sink(base), f"{base}/checkpoint-report", "append", trigger))
    return queries


def read_stream_report(spark: SparkSession, base: str) -> DataFrame:
    """The stored report as it stands."""
    return _current(live.read_batches(spark, f"{base}/report", REPORT))


def live_stream_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the video, viewer and chat logs through the report."""
    base = work_dir(spark, "live-report")
    run_stream_report(spark, *(live.table_glob(tables_dir, t) for t in ("video_records", "viewer_events", "chat_records")), base)
    return read_stream_report(spark, base)
