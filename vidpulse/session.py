"""Session set-up and the shared work folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
_copies: ContextVar[list[str] | None] = ContextVar("copies", default=None)


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "vidpulse",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings every job assumes: UTC, AQE, Arrow, no UI."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.execution.arrow.maxRecordsPerBatch", "2048")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _checkpoint_base(spark: SparkSession) -> str:
    sc = spark.sparkContext
    base = spark.conf.get(CHECKPOINT_CONF, None) or sc.getCheckpointDir()
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder every executor can reach")
        base = tempfile.mkdtemp(prefix="vidpulse-")
    if base.startswith("file:") and not sc.master.startswith("local"):
        raise RuntimeError(f"{CHECKPOINT_CONF} names a folder of one machine: {base}")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(base)
    if base.startswith("file:"):
        base = base[len("file:"):]
    return base


def materialize(df: DataFrame, name: str = "stage", group_rows: int | None = None) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    Used where a job reads one derived table several times (decoded frames,
    presence), so the expensive steps run once.  One write job; the read is
    a plain scan with column pruning, and a lost executor re-reads files
    instead of recomputing the lineage.  Tasks hold a row group at a time, so
    tables with rows of many megabytes limit its ``group_rows``.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    if (copies := _copies.get()) is not None:
        copies.append(path)
    writer = df.write if group_rows is None else df.write.option("parquet.block.row.count.limit", group_rows)
    writer.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def finish(spark: SparkSession, build: Callable[[], DataFrame], name: str = "result") -> DataFrame:
    """Write what ``build`` returns, like ``materialize``, and remove the copies that were made on the way to it.

    For steps of a long job: each leaves its result in the shared folder and
    nothing else.  ``build`` must not hand out other tables that read its copies.
    """
    copies: list[str] = []
    outer = _copies.set(copies)
    try:
        result = build()
        path = work_dir(spark, name)
        result.write.parquet(path)
    finally:
        _copies.reset(outer)
        for copy in copies:
            folder = spark._jvm.org.apache.hadoop.fs.Path(copy)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
    if (around := _copies.get()) is not None:
        around.append(path)
    return spark.read.schema(result.schema).parquet(path)


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the cluster's shared checkpoint folder.

    The folder comes from ``spark.checkpoint.dir``.  Only a local-mode
    session without that setting gets one of its own, made under the
    system temporary folder; a cluster session without it is an error,
    or with a ``file:`` folder is an error, since executors must all see
    the same folder.
    """
    base = _checkpoint_base(spark)
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
