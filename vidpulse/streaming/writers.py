"""The two table writers: validate a topic and store each valid record once.

Each micro-batch writes four outputs into folders named by its query and
batch id, so a query with a new checkpoint adds to what earlier ones stored:

* the stored table's new rows (keys the table does not hold yet),
* the quarantine (rejected records with their reason),
* per-minute processed and error counts of the batch's new records,
* a ledger of the (partition, offset) pairs the batch handled.

"New" is decided against every earlier batch (and any rows stored before the
writer existed), never against the batch's own folder, so a batch retried
after a failure rewrites exactly the same files.  Small batch folders are
merged as they add up; ``read_table_files`` reads old flat files, batches and
merged folders as one table.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from vidpulse.functions.jsonrec import chat_classified, strict_metrics
from vidpulse.operators import chat as ch
from vidpulse.operators import metrics as mt
from vidpulse.schemas import CHAT_MESSAGES, STREAM_METRICS
from vidpulse.sources.batch_folders import BATCH, BatchFolders, current_folders, read_folders
from vidpulse.sources.sinks import table_exists
from vidpulse.sources.tables import read_stream
from vidpulse.streaming.live import query_id, run_query

def read_table_files(spark: SparkSession, path: str, schema: StructType,
                     defaults: dict[str, object] | None = None, without_batch: str | None = None) -> DataFrame:
    """All rows of a writer's table, old flat files and batch folders alike."""
    own = f"/{BATCH}={without_batch}"
    df = read_folders(spark, [p for p in current_folders(spark, path) if not p.endswith(own)], schema)
    for name, value in (defaults or {}).items():
        df = df.withColumn(name, F.coalesce(F.col(name), F.lit(value).cast(schema[name].dataType)))
    return df


def ensure_writer_table(spark: SparkSession, path: str, schema: StructType) -> None:
    """Create an empty table if absent; an existing table is left as it is."""
    if not table_exists(spark, path):
        spark.createDataFrame([], schema).write.parquet(f"{path}/{BATCH}=init")


LEDGER = StructType.fromJson({"type": "struct", "fields": [
    {"name": "partition", "type": "integer", "nullable": True, "metadata": {}},
    {"name": "offset", "type": "long", "nullable": True, "metadata": {}}]})
QUARANTINE = StructType.fromJson({"type": "struct", "fields": [
    {"name": "partition", "type": "integer", "nullable": True, "metadata": {}},
    {"name": "offset", "type": "long", "nullable": True, "metadata": {}},
    {"name": "log_time", "type": "timestamp", "nullable": True, "metadata": {}},
    {"name": "reason", "type": "string", "nullable": True, "metadata": {}}]})
STATS = StructType.fromJson({"type": "struct", "fields": [
    {"name": "window_start", "type": "timestamp", "nullable": True, "metadata": {}},
    {"name": "processed", "type": "long", "nullable": True, "metadata": {}},
    {"name": "errors", "type": "long", "nullable": True, "metadata": {}}]})


def _offset_ranges(batch: DataFrame, partition_col: str, offset_col: str) -> F.Column | None:
    """A filter for stored rows at or above the batch's lowest offset in each of its partitions.

    One row per Kafka partition comes back to the driver; the filter is
    pushed down to the Parquet scan so older files are skipped.
    """
    lows = batch.groupBy("partition").agg(F.min("offset").alias("low")).collect()
    cond = None
    for r in lows:
        c = (F.col(partition_col) == r["partition"]) & (F.col(offset_col) >= r["low"])
        cond = c if cond is None else cond | c
    return cond


def _new_records(spark: SparkSession, batch: DataFrame, ledger: str, batch_id: str) -> DataFrame:
    batch = batch.dropDuplicates(["partition", "offset"])
    seen = read_table_files(spark, ledger, LEDGER, without_batch=batch_id)
    cond = _offset_ranges(batch, "partition", "offset")
    if cond is not None:
        seen = seen.filter(cond)
    return batch.join(seen, ["partition", "offset"], "left_anti")


def _minute_counts(records: DataFrame) -> DataFrame:
    return records.groupBy(F.window("log_time", "60 seconds").start.alias("window_start")).agg(
        F.count_if(F.col("reject_reason").isNull()).alias("processed"),
        F.count_if(F.col("reject_reason").isNotNull()).alias("errors"))


def writer_sink(spark: SparkSession, base: str, to_rows: Callable[[DataFrame], DataFrame], table: str,
                table_schema: StructType, keys: list[str], defaults: dict[str, object] | None = None,
                stored_filter: Callable[[DataFrame], F.Column | None] | None = None):
    """foreachBatch writer of a table writer: rows, quarantine, counts and ledger.

    ``stored_filter`` narrows the stored rows checked for existing keys to
    those the batch's rows could collide with.
    """
    stored_rows = BatchFolders(table, table_schema)
    ledger, quarantine, stats = (BatchFolders(f"{base}/{name}", schema) for name, schema in
                                 (("ledger", LEDGER), ("quarantine", QUARANTINE), ("stats", STATS)))

    def write(batch: DataFrame, number: int) -> None:
        query = query_id(batch)
        batch_id = f"{query}-{number}"
        fresh = _new_records(spark, batch, ledger.path, batch_id).persist()
        candidates = to_rows(fresh.filter(F.col("reject_reason").isNull())).persist()
        try:
            stored = read_table_files(spark, table, table_schema, defaults, without_batch=batch_id)
            cond = stored_filter(candidates) if stored_filter else None
            if cond is not None:
                stored = stored.filter(cond)
            rows = candidates.join(stored.select(*keys), keys, "left_anti")
            stored_rows.write(rows.select(*[f.name for f in table_schema.fields]), query, number)
            quarantine.write(fresh.filter(F.col("reject_reason").isNotNull()).select(
                "partition", "offset", "log_time", F.col("reject_reason").alias("reason")), query, number)
            stats.write(_minute_counts(fresh), query, number)
            ledger.write(fresh.select("partition", "offset"), query, number)
        finally:
            candidates.unpersist()
            fresh.unpersist()

    return write


def writer_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per-minute processed and error counts over every batch so far."""
    s = read_table_files(spark, f"{base}/stats", STATS)
    return s.groupBy("window_start").agg(F.sum("processed").alias("processed"), F.sum("errors").alias("errors"))


def _chat_table_rows(valid: DataFrame) -> DataFrame:
    rows = ch.chat_rows(valid)
    return rows.select(
        (F.shiftleft(F.col("kafka_partition").cast("bigint"), 48) + F.col("kafka_offset")).alias("id"),
        "stream_id", "sender_sid", "message_text", "timestamp", "kafka_offset", "kafka_partition",
        F.current_timestamp().alias("created_at"))


def _chat_key_range(rows: DataFrame) -> F.Column | None:
    """Stored chat rows that could share a (partition, offset) with ``rows``."""
    return _offset_ranges(rows.select(F.col("kafka_partition").alias("partition"),
                                      F.col("kafka_offset").alias("offset")), "kafka_partition", "kafka_offset")


def _metrics_time_range(rows: DataFrame) -> F.Column | None:
    """Stored metric rows inside the batch's range of metric times."""
    r = rows.agg(F.min(F.unix_micros("metrics_timestamp")).alias("lo"),
                 F.max(F.unix_micros("metrics_timestamp")).alias("hi")).first()
    if r["lo"] is None:
        return None
    return F.col("metrics_timestamp").between(*(F.timestamp_micros(F.lit(t)) for t in (r["lo"], r["hi"])))


def run_chat_writer(spark: SparkSession, source: str, table: str, base: str, trigger: dict | None = None):
    """Validate the chat topic and store each valid message once in the chat table.

    An older table without ``stream_id`` is read with ``''`` for its rows.
    Row ids come from the natural key: ``partition << 48 | offset``.
    """
    ensure_writer_table(spark, table, CHAT_MESSAGES)
    stream = chat_classified(read_stream(spark, source, "chat_records").select(
        "partition", "offset", "log_time", "value"))
    sink = writer_sink(spark, base, _chat_table_rows, table, CHAT_MESSAGES, ["kafka_partition", "kafka_offset"],
                       {"stream_id": ""}, _chat_key_range)
    return run_query(stream, sink, f"{base}/checkpoint", "append", trigger)


def _metrics_table_rows(valid: DataFrame) -> DataFrame:
    rows = mt.metric_rows(valid)
    out = [F.xxhash64("stream_id", "metrics_timestamp").alias("id"), "stream_id", "metrics_timestamp"]
    out += [F.col(f.name).cast(f.dataType).alias(f.name) for f in STREAM_METRICS.fields
            if f.name not in ("id", "stream_id", "metrics_timestamp", "created_at")]
    return rows.select(*out, F.current_timestamp().alias("created_at"))


def run_metrics_writer(spark: SparkSession, source: str, table: str, base: str, trigger: dict | None = None):
    """Validate the metrics topic strictly and append each new (stream_id, metrics_timestamp) once."""
    ensure_writer_table(spark, table, STREAM_METRICS)
    stream = strict_metrics(read_stream(spark, source, "metric_records").select(
        "partition", "offset", "log_time", "value"))
    sink = writer_sink(spark, base, _metrics_table_rows, table, STREAM_METRICS, ["stream_id", "metrics_timestamp"],
                       stored_filter=_metrics_time_range)
    return run_query(stream, sink, f"{base}/checkpoint", "append", trigger)
