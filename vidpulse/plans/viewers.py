"""Viewer jobs over a folder of tables: each takes ``(spark, tables_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vidpulse.operators import metrics as mt
from vidpulse.operators import viewers as vw
from vidpulse.session import materialize
from vidpulse.sources.tables import read_table


def _events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "viewer_events")


def viewer_presence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Membership intervals per stream and session from the socket log."""
    return vw.viewer_presence(_events(spark, tables_dir))


def _presence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return materialize(viewer_presence(spark, tables_dir))


def viewer_count_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The viewer count announced after each join and disconnect."""
    return vw.viewer_count_timeline(_events(spark, tables_dir))


def current_viewers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions still watching each stream at the end of the log."""
    return vw.current_viewers(viewer_presence(spark, tables_dir))


def viewers_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The viewer count of each metric record's stream at its instant."""
    rows = mt.metric_rows(mt.validated_metrics(read_table(spark, tables_dir, "metric_records")))
    return vw.viewers_as_of(rows, _presence(spark, tables_dir))


def peak_concurrent_viewers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stream's largest audience and when it was first reached."""
    return vw.peak_concurrent_viewers(_presence(spark, tables_dir))


def watch_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions, memberships, open memberships and watch time per stream."""
    return vw.watch_time(viewer_presence(spark, tables_dir))


def approx_distinct_viewers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct joining sessions per stream and day."""
    return vw.approx_distinct_viewers(_events(spark, tables_dir))
