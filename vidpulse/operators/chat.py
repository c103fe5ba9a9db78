"""Chat operators: submissions, the chat topic, the stored chat table and views of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vidpulse.functions.exprs import epoch_decimal_text, epoch_seconds, strip_ws, utc_hour
from vidpulse.functions.jsonrec import chat_classified
from vidpulse.operators import viewers as vw
from vidpulse.sources.tables import distinct_records

ARRIVAL = ["log_time", "partition", "offset"]


def chat_submit(submissions: DataFrame) -> DataFrame:
    """Browser submissions as the chat server publishes them.

    Message and stream id are stripped of white space; blanks are dropped.
    The sender is ``User_`` plus the first 6 characters of the session id.
    Every send is an event, so repeats stay.
    """
    s = submissions.select("sid", strip_ws("stream_id").alias("stream_id"), strip_ws("message").alias("text"),
                           "submitted_at")
    s = s.filter(F.col("text").isNotNull() & (F.col("text") != "")
                 & F.col("stream_id").isNotNull() & (F.col("stream_id") != ""))
    return s.select("sid", "stream_id", F.concat(F.lit("User_"), F.substring("sid", 1, 6)).alias("sender"),
                    "text", epoch_seconds("submitted_at").alias("timestamp"))


def legacy_chat_records(submissions: DataFrame) -> DataFrame:
    """The single-server form: no stream, sender is the session id, id is session and time."""
    s = submissions.select("sid", strip_ws("message").alias("text"), "submitted_at")
    s = s.filter(F.col("text").isNotNull() & (F.col("text") != ""))
    return s.select(F.concat(F.col("sid"), F.lit("_"), epoch_decimal_text("submitted_at")).alias("id"),
                    F.col("sid").alias("sender"), "text", epoch_seconds("submitted_at").alias("timestamp"))


def validated_chat(records: DataFrame) -> DataFrame:
    """Every distinct chat record with the writer's ``reject_reason`` and parsed fields.

    Rules, first failing wins: ``empty``, ``bad_utf8``, ``bad_json``,
    ``no_stream_id`` (not an object, or a falsy stream id), ``missing_field``
    (no sender, text or timestamp key), ``blank_stream_id`` and
    ``bad_timestamp`` (neither a number nor a numeric string).
    """
    return chat_classified(distinct_records(records).select("partition", "offset", "log_time", "value"))


def validate_chat(records: DataFrame) -> DataFrame:
    """Every distinct chat record with its ``reject_reason`` (null when valid)."""
    return validated_chat(records).select("partition", "offset", "reject_reason")


def chat_rows(validated: DataFrame) -> DataFrame:
    """Valid records in the stored table's form: stripped stream id, sender cut to 40 characters."""
    ok = validated.filter(F.col("reject_reason").isNull())
    return ok.select(F.col("partition").alias("kafka_partition"), F.col("offset").alias("kafka_offset"),
                     F.col("store_stream_id").alias("stream_id"), F.col("store_sender").alias("sender_sid"),
                     F.col("store_text").alias("message_text"),
                     F.timestamp_micros("store_ts_us").alias("timestamp"))


def chat_rejects(validated: DataFrame) -> DataFrame:
    """Rejected chat records with their append time and reason."""
    return validated.filter(F.col("reject_reason").isNotNull()).select(
        "partition", "offset", "log_time", F.col("reject_reason").alias("reason"))


def replay_chat_log(records: DataFrame) -> DataFrame:
    """Each distinct record decoded: object or not, and its string and number fields."""
    v = validated_chat(records)
    return v.select("partition", "offset", "log_time", F.col("is_object").alias("is_json"),
                    "stream_id", "sender", "text", "timestamp")


def live_feed_rows(classified: DataFrame) -> DataFrame:
    """Decodable objects with a non-empty string stream id, identified by ``partition-offset``."""
    ok = classified.filter(F.col("is_object") & F.col("stream_id").isNotNull() & (F.col("stream_id") != ""))
    return ok.select(F.concat_ws("-", F.col("partition").cast("string"), F.col("offset").cast("string")).alias("id"),
                     "stream_id", "sender", "text", "timestamp", "log_time", "partition", "offset")


def live_chat_broadcast(records: DataFrame, with_arrival: bool = False, stream_id: str | None = None) -> DataFrame:
    """The live feed: each id once, routed by its exact stream id (optionally one stream's feed)."""
    rows = live_feed_rows(chat_classified(records.select("partition", "offset", "log_time", "value")))
    if stream_id is not None:
        rows = rows.filter(F.col("stream_id") == F.lit(stream_id))
    rows = rows.dropDuplicates(["id"])
    return rows if with_arrival else rows.select("id", "stream_id", "sender", "text", "timestamp")


def chat_deliveries(feed: DataFrame, presence: DataFrame) -> DataFrame:
    """Each live message once per session in its stream's room when it arrives (by append time)."""
    items = feed.select("id", "stream_id", "sender", "text", "timestamp", "log_time")
    return vw.deliveries(items, "log_time", presence).select("id", "stream_id", "sid", "sender", "text",
                                                             "timestamp", "log_time")


def _history_id() -> F.Column:
    both = F.col("kafka_partition").isNotNull() & F.col("kafka_offset").isNotNull()
    return F.when(both, F.concat_ws("-", F.col("kafka_partition").cast("string"),
                                    F.col("kafka_offset").cast("string"))).otherwise(F.col("id").cast("string"))


def chat_history(messages: DataFrame, limit: int = 100, stream_id: str | None = None) -> DataFrame:
    """The newest ``limit`` stored messages of each stream, ranked oldest first.

    Order is timestamp, partition, offset, row id (nulls first).  The cut is
    a per-stream top-k, which Spark applies before the shuffle.  With
    ``stream_id`` only that stream is read (exact, case-sensitive match,
    pushed down to the scan).
    """
    if stream_id is not None:
        messages = messages.filter(F.col("stream_id") == F.lit(stream_id))
    order_desc = [F.col("timestamp").desc(), F.col("kafka_partition").desc(), F.col("kafka_offset").desc(),
                  F.col("id").desc()]
    w = Window.partitionBy("stream_id").orderBy(*order_desc)
    kept = messages.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= limit)
    w_up = Window.partitionBy("stream_id").orderBy(F.col("_rn").desc())
    ranked = kept.withColumn("rank", F.row_number().over(w_up))
    return ranked.select("stream_id", "rank", _history_id().alias("id"), F.col("sender_sid").alias("sender"),
                         F.col("message_text").alias("text"), epoch_seconds("timestamp").alias("timestamp"))


def chat_tail(feed: DataFrame, limit: int = 20) -> DataFrame:
    """Last ``limit`` live messages per stream by arrival; a repeated id keeps its first arrival."""
    first = feed.groupBy("id").agg(F.min(F.struct(*ARRIVAL, "stream_id", "sender", "text", "timestamp")).alias("r"))
    rows = first.select("id", "r.*")
    w = Window.partitionBy("stream_id").orderBy(*[F.col(c).desc() for c in ARRIVAL])
    kept = rows.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= limit)
    w_up = Window.partitionBy("stream_id").orderBy(F.col("_rn").desc())
    return kept.select("stream_id", F.row_number().over(w_up).alias("position"), "id", "sender", "text",
                       "timestamp")


def chat_view_merge(history: DataFrame, feed: DataFrame, limit: int = 20) -> DataFrame:
    """A viewer's pane: history then live, repeated ids dropped, last ``limit`` once live chat exists."""
    h = history.select("stream_id", "id", "sender", "text", "timestamp", F.lit("history").alias("origin"),
                       F.struct(F.lit(0).alias("o"), F.col("rank").cast("long").alias("a"),
                                F.lit(None).cast("timestamp").alias("t"), F.lit(0).alias("p"),
                                F.lit(0).cast("long").alias("f")).alias("_k"))
    lv = feed.select("stream_id", "id", "sender", "text", "timestamp", F.lit("live").alias("origin"),
                     F.struct(F.lit(1).alias("o"), F.lit(0).cast("long").alias("a"), F.col("log_time").alias("t"),
                              F.col("partition").alias("p"), F.col("offset").alias("f")).alias("_k"))
    both = h.unionByName(lv)
    first = both.groupBy("stream_id", "id").agg(
        F.min(F.struct("_k", "sender", "text", "timestamp", "origin")).alias("r"))
    rows = first.select("stream_id", "id", "r._k", "r.sender", "r.text", "r.timestamp", "r.origin")
    live_streams = feed.select(F.col("stream_id").alias("_ls")).distinct()
    w = Window.partitionBy("stream_id").orderBy(F.col("_k").desc())
    tail = rows.join(live_streams, rows["stream_id"] == live_streams["_ls"], "left_semi")
    tail = tail.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= limit).drop("_rn")
    rest = rows.join(live_streams, rows["stream_id"] == live_streams["_ls"], "left_anti")
    kept = tail.unionByName(rest)
    w_up = Window.partitionBy("stream_id").orderBy("_k")
    return kept.select("stream_id", F.row_number().over(w_up).alias("position"), "id", "sender", "text",
                       "timestamp", "origin")


def chat_activity(rows: DataFrame, period: str = "60 seconds") -> DataFrame:
    """Messages, distinct senders and empty messages per stream and minute."""
    per = rows.groupBy("stream_id", F.window("timestamp", period).alias("w")).agg(
        F.count(F.lit(1)).alias("messages"), F.count_distinct("sender_sid").alias("senders"),
        F.count_if(F.col("message_text") == "").alias("empty_messages"))
    return per.select("stream_id", F.col("w.start").alias("minute_start"), "messages", "senders", "empty_messages")


def stored_messages_once(messages: DataFrame) -> DataFrame:
    """The stored table without second copies of one (partition, offset); lowest id wins.

    One aggregate per key (the minimum of a struct led by ``id``), combined
    map-side; rows without a partition or offset are all kept.
    """
    cols = messages.columns
    keyed = messages.filter(F.col("kafka_partition").isNotNull() & F.col("kafka_offset").isNotNull())
    first = keyed.groupBy("kafka_partition", "kafka_offset").agg(
        F.min(F.struct("id", *[c for c in cols if c not in ("id", "kafka_partition", "kafka_offset")])).alias("r"))
    kept = first.select(*[F.col(c) if c in ("kafka_partition", "kafka_offset") else F.col(f"r.{c}") for c in cols])
    loose = messages.filter(F.col("kafka_partition").isNull() | F.col("kafka_offset").isNull())
    return kept.unionByName(loose)


def chat_top_senders(messages: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` most active senders per stream, by count then sender id."""
    once = stored_messages_once(messages)
    per = once.groupBy("stream_id", "sender_sid").agg(F.count(F.lit(1)).alias("messages"))
    w = Window.partitionBy("stream_id").orderBy(F.col("messages").desc(), F.col("sender_sid").asc())
    ranked = per.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top)
    return ranked.select("stream_id", F.col("rank").cast("int"), "sender_sid", "messages")


def chat_engagement(rows: DataFrame, presence: DataFrame, as_of: DataFrame) -> DataFrame:
    """Messages per viewer-hour per stream; open memberships end at ``as_of``."""
    msgs = rows.groupBy("stream_id").agg(F.count(F.lit(1)).alias("messages"))
    end = as_of.select(F.unix_micros("as_of").alias("v")).first()["v"]
    hours = vw.presence_hours(presence.withColumn("as_of", F.timestamp_micros(F.lit(end).cast("bigint"))))
    j = msgs.join(hours, "stream_id", "full_outer")
    j = j.select("stream_id", F.coalesce("messages", F.lit(0)).cast("bigint").alias("messages"),
                 F.coalesce("viewer_hours", F.lit(0.0)).alias("viewer_hours"))
    return j.withColumn("messages_per_viewer_hour",
                        F.when(F.col("viewer_hours") != 0, F.col("messages") / F.col("viewer_hours")))


def approx_distinct_chatters(rows: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct senders per stream and UTC hour (HyperLogLog++)."""
    return rows.groupBy("stream_id", utc_hour("timestamp").alias("hour_start")).agg(
        F.approx_count_distinct("sender_sid", rsd).alias("approx_senders"))


# Reference SQL (DuckDB) over the stored chat table, used to check the views.
CHAT_HISTORY_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY stream_id
            ORDER BY timestamp DESC NULLS LAST, kafka_partition DESC NULLS LAST,
                     kafka_offset DESC NULLS LAST, id DESC NULLS LAST) AS rn
  FROM chat_messages)
SELECT stream_id,
       CAST(row_number() OVER (PARTITION BY stream_id ORDER BY rn DESC) AS INTEGER) AS rank,
       CASE WHEN kafka_partition IS NOT NULL AND kafka_offset IS NOT NULL
            THEN CAST(kafka_partition AS VARCHAR) || '-' || CAST(kafka_offset AS VARCHAR)
            ELSE CAST(id AS VARCHAR) END AS id,
       sender_sid AS sender, message_text AS text, epoch_us(timestamp) / 1e6 AS timestamp
FROM r WHERE rn <= 100
"""

STORED_ONCE_SQL = """
SELECT * FROM chat_messages
WHERE kafka_partition IS NULL OR kafka_offset IS NULL
   OR id = (SELECT min(id) FROM chat_messages c
            WHERE c.kafka_partition = chat_messages.kafka_partition
              AND c.kafka_offset = chat_messages.kafka_offset)
"""

TOP_SENDERS_SQL = """
WITH once AS (""" + STORED_ONCE_SQL + """),
per AS (SELECT stream_id, sender_sid, count(*) AS messages FROM once GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY stream_id ORDER BY messages DESC, sender_sid) AS rank FROM per)
SELECT stream_id, CAST(rank AS INTEGER) AS rank, sender_sid, messages FROM r WHERE rank <= 10
"""

# White space for SQL engines without Unicode classes: the same set as strip_ws.
_SQL_WS = r"[\t\n\x0b\x0c\r\x1c-\x20\x85\xa0\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"

CHAT_SUBMIT_SQL = """
WITH s AS (
  SELECT sid, regexp_replace(stream_id, '^WS+|WS+$', '', 'g') AS stream_id,
         regexp_replace(message, '^WS+|WS+$', '', 'g') AS text, submitted_at
  FROM chat_submissions)
SELECT sid, stream_id, 'User_' || substr(sid, 1, 6) AS sender, text, epoch_us(submitted_at) / 1e6 AS timestamp
FROM s WHERE text IS NOT NULL AND text <> '' AND stream_id IS NOT NULL AND stream_id <> ''
""".replace("WS", _SQL_WS)
