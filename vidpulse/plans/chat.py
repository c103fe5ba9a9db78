"""Chat jobs over a folder of tables: each takes ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vidpulse.operators import chat as ch
from vidpulse.operators import viewers as vw
from vidpulse.sources.tables import read_table


def _records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "chat_records")


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "chat_messages")


def _rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ch.chat_rows(ch.validated_chat(_records(spark, tables_dir)))


def validate_chat(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct chat record with the first writer rule it breaks, or null."""
    return ch.validate_chat(_records(spark, tables_dir))


def chat_writer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid chat records in the stored table's form, one per (partition, offset)."""
    return _rows(spark, tables_dir)


def chat_submit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Browser submissions turned into the chat topic's records (stripped, sender prefixed)."""
    return ch.chat_submit(read_table(spark, tables_dir, "chat_submissions"))


def legacy_chat_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Submissions in the single-server form: no stream, session-based ids."""
    return ch.legacy_chat_records(read_table(spark, tables_dir, "chat_submissions"))


def replay_chat_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chat topic decoded record by record, for inspection and backfills."""
    return ch.replay_chat_log(_records(spark, tables_dir))


def live_chat_broadcast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The live feed: decodable chat objects with their partition-offset id, each id once."""
    return ch.live_chat_broadcast(_records(spark, tables_dir))


def chat_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest 100 stored messages of each stream, ranked oldest first."""
    return ch.chat_history(_messages(spark, tables_dir))


def chat_tail(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last 20 live messages of each stream by arrival, repeated ids dropped."""
    return ch.chat_tail(ch.live_chat_broadcast(_records(spark, tables_dir), with_arrival=True))


def chat_view_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A viewer's chat pane: history then live messages, trimmed to 20 once live chat exists."""
    history = ch.chat_history(_messages(spark, tables_dir))
    feed = ch.live_chat_broadcast(_records(spark, tables_dir), with_arrival=True)
    return ch.chat_view_merge(history, feed)


def chat_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages, distinct senders and empty messages per stream and minute."""
    return ch.chat_activity(_rows(spark, tables_dir))


def chat_top_senders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most active senders of each stream in the stored table."""
    return ch.chat_top_senders(_messages(spark, tables_dir))


def chat_store_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored chat table without second copies of one (partition, offset)."""
    return ch.stored_messages_once(_messages(spark, tables_dir))


def chat_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chat messages per viewer-hour for each stream."""
    events = read_table(spark, tables_dir, "viewer_events")
    presence = vw.viewer_presence(events)
    as_of = events.agg(F.max("event_time").alias("as_of"))
    return ch.chat_engagement(_rows(spark, tables_dir), presence, as_of)


def approx_distinct_chatters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct senders per stream and hour."""
    return ch.approx_distinct_chatters(_rows(spark, tables_dir))


def chat_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chat server's fan-out: each live message once per session in its stream's room."""
    feed = ch.live_chat_broadcast(_records(spark, tables_dir), with_arrival=True)
    presence = vw.viewer_presence(read_table(spark, tables_dir, "viewer_events"))
    return ch.chat_deliveries(feed, presence)
