"""Sinks: stored tables written idempotently, record logs, and reports.

Tables are Parquet folders.  An append writes only keys the table lacks
(a left-anti join on the natural key), so replaying a micro-batch or a
whole job adds nothing; a ``foreachBatch`` writer also names each batch's
files by batch id so a retried batch overwrites its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a table folder or file exists (any Hadoop file system)."""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """Full paths of the files and folders right inside ``path``."""
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return [entry.getPath().toString() for entry in hpath.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(hpath)]


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the calling job made itself."""
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark._jsc.hadoopConfiguration()).delete(hpath, True)


def ensure_folder(spark: SparkSession, path: str) -> None:
    """Create a folder (on any Hadoop file system) so a file stream can start on it empty."""
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(hpath)


def read_existing(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A stored table, or an empty one with ``schema`` when it does not exist yet."""
    if table_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def append_new(spark: SparkSession, rows: DataFrame, path: str, keys: list[str],
               partition_by: list[str] | None = None) -> None:
    """Append ``rows`` whose ``keys`` the table at ``path`` lacks.

    The table's file listing is fixed when the write is planned, so the
    anti-join never sees the files this write adds.
    """
    existing = read_existing(spark, path, rows.schema)
    fresh = rows.join(existing.select(*keys), keys, "left_anti")
    writer = fresh.write.mode("append")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def publish_json_records(df: DataFrame, key: str | None = None) -> DataFrame:
    """Rows as UTF-8 JSON record values, nulls written explicitly; keyed by ``key`` when given."""
    value = F.encode(F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}), "UTF-8")
    k = F.encode(F.col(key), "UTF-8") if key else F.lit(None).cast("binary")
    return df.select(k.alias("key"), value.alias("value"))


def write_records(records: DataFrame, path: str, partitions: int | None = None) -> None:
    """Write a keyed record log (key, value) as Parquet, clustered by key."""
    out = records.repartition(partitions, "key") if partitions else records
    out.write.mode("append").parquet(path)


def write_topic(records: DataFrame, bootstrap: str, topic: str) -> None:
    """Write ``key`` and ``value`` of each record to a Kafka topic.  Needs the Kafka connector on the classpath."""
    records.select("key", "value").write.format("kafka").option("kafka.bootstrap.servers", bootstrap).option("topic", topic).save()


def append_to_database(rows: DataFrame, url: str, table: str, properties: dict[str, str], connections: int = 8) -> None:
    """Append rows to a database table over JDBC, through at most ``connections`` connections at once.

    A repeated append is not recognised here: leave out stored keys first, or
    let the table's unique key refuse them.
    """
    rows.write.option("numPartitions", connections).jdbc(url, table, mode="append", properties=properties)


def write_report(df: DataFrame, rows: int = 20, target: str | None = None) -> None:
    """Print the first ``rows`` of a report untruncated, and write all of it to the folder ``target`` if given."""
    if target:
        df.write.mode("errorifexists").parquet(target)
        df = df.sparkSession.read.parquet(target)
        print(f"first {rows} rows; all are in {target}")
    df.show(rows, truncate=False)
