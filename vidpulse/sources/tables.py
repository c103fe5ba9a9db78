"""Readers for the platform's tables and logs.

A folder of tables holds one Parquet dataset per name (``<dir>/<name>.parquet``).
Batch reads and streaming reads share the declared schemas, so a live job sees
exactly the columns its batch twin sees.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.readwriter import DataStreamReader

from vidpulse.schemas import TABLES

BYTES_PER_TRIGGER = 64 * 1024 ** 3


def table_path(tables_dir: str, name: str) -> str:
    """Where table ``name`` lives in a tables folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Batch scan of one table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(table_path(tables_dir, name))


def limited(reader: DataStreamReader, files_per_trigger: int | None = None, bytes_per_trigger: int = BYTES_PER_TRIGGER) -> DataStreamReader:
    """Limit a file stream's batches: by files if that number is given, else by bytes (but at least one file)."""
    if files_per_trigger:
        return reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.option("maxBytesPerTrigger", bytes_per_trigger)


def read_stream(spark: SparkSession, path: str, name: str, files_per_trigger: int | None = None,
                bytes_per_trigger: int = BYTES_PER_TRIGGER) -> DataFrame:
    """File-stream read of a log folder with the schema of table ``name``, in batches of a limited size.

    A Kafka topic has the same columns; ``read_record_stream`` reads one.
    """
    return limited(spark.readStream.schema(TABLES[name]), files_per_trigger, bytes_per_trigger).parquet(path)


def read_record_stream(spark: SparkSession, bootstrap: str, topic: str, start: str = "latest",
                       records_per_trigger: int = 1_000_000) -> DataFrame:
    """Subscribe to a Kafka topic and yield key, value, partition, offset and log time.

    A batch takes at most ``records_per_trigger`` records, so a job that
    catches up after a stop does so in steps of a known size.

    Lost offsets (retention, compaction) are tolerated rather than failing
    the query.  Needs the Kafka connector on the classpath.
    """
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap)
        .option("subscribe", topic)
        .option("startingOffsets", start)
        .option("maxOffsetsPerTrigger", records_per_trigger)
        .option("failOnDataLoss", "false")
        .load()
    )
    return raw.select("partition", "offset", "key", "value", F.col("timestamp").alias("log_time"))


def as_video_records(records: DataFrame) -> DataFrame:
    """Kafka video records in the video log's shape: received now, processing time unmeasured."""
    return records.select("partition", "offset", "key", "value", "log_time",
                          F.current_timestamp().alias("received_at"),
                          F.lit(None).cast("bigint").alias("processing_us"))


def replay_records(spark: SparkSession, bootstrap: str, topic: str) -> DataFrame:
    """Batch read of a Kafka topic from its earliest offset."""
    raw = (
        spark.read.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest")
        .option("failOnDataLoss", "false")
        .load()
    )
    return raw.select("partition", "offset", "key", "value", F.col("timestamp").alias("log_time"))


def read_jdbc_table(spark: SparkSession, url: str, table: str, properties: dict[str, str],
                    partition_column: str | None = None, lower: int | None = None,
                    upper: int | None = None, partitions: int = 8) -> DataFrame:
    """Read a stored table over JDBC, split into ranges of ``partition_column``.

    Without a partition column the whole table would come through one task,
    so the stored tables' rising ``id`` is the natural split.
    """
    if partition_column is None:
        return spark.read.jdbc(url, table, properties=properties)
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower,
                           upperBound=upper, numPartitions=partitions, properties=properties)


def distinct_records(records: DataFrame) -> DataFrame:
    """Drop repeated copies of one (partition, offset); copies are identical rows."""
    return records.dropDuplicates(["partition", "offset"])
