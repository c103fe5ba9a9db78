"""Data-quality reports over the three record logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidpulse.functions.exprs import floor_div, utc_hour
from vidpulse.operators import sequence as seq

OFFSET_BLOCK = 1_000_000


def offset_gaps(records: DataFrame, source: str) -> DataFrame:
    """Consecutive distinct offsets of a partition more than 1 apart."""
    offs = records.select("partition", "offset").distinct()
    nxt = seq.with_neighbour(offs, ["partition"], ["offset"], floor_div(F.col("offset"), OFFSET_BLOCK),
                             ["offset"], "next")
    gaps = nxt.filter(F.col("has_next") & (F.col("next_offset") - F.col("offset") > 1))
    return gaps.select(F.lit(source).alias("source"), "partition", F.col("offset").alias("after_offset"),
                       F.col("next_offset"), (F.col("next_offset") - F.col("offset") - 1).alias("missing"))


def offset_gap_report(logs: dict[str, DataFrame]) -> DataFrame:
    """Missing offsets per source and partition, for every log given as ``{source: records}``."""
    out = None
    for source, records in logs.items():
        g = offset_gaps(records, source)
        out = g if out is None else out.unionByName(g)
    return out


def retry_duplicate_report(records: DataFrame) -> DataFrame:
    """Producer retries per stream: records repeating an earlier record's key and value.

    Values are compared through their SHA-256 digest and length, so the
    grouping shuffles 40 bytes per record instead of the frame payload.
    """
    recs = records.select(
        "partition", "offset", "key", F.octet_length("value").alias("_len"),
        F.sha2("value", 256).alias("_h"), F.col("value").isNull().alias("_null")).dropDuplicates(["partition", "offset"])
    groups = recs.groupBy("partition", "key", "_h", "_len", "_null").agg(
        F.count(F.lit(1)).alias("_n"))
    per = groups.select(F.col("key").cast("string").alias("stream_id"), "_n",
                        (F.col("_n") - 1).alias("_retried"),
                        ((F.col("_n") - 1) * F.coalesce(F.col("_len"), F.lit(0))).alias("_rbytes"))
    return per.groupBy("stream_id").agg(
        F.sum("_n").cast("bigint").alias("records"), F.sum("_retried").cast("bigint").alias("retried"),
        F.sum("_rbytes").cast("bigint").alias("retried_bytes"))


def reject_summary(rejects: dict[str, DataFrame]) -> DataFrame:
    """Rejected records per source, reason and UTC hour of append time.

    ``rejects`` maps a source name to rows with ``log_time`` and ``reason``.
    """
    out = None
    for source, r in rejects.items():
        part = r.select(F.lit(source).alias("source"), "reason",
                        utc_hour("log_time").alias("hour_start"))
        out = part if out is None else out.unionByName(part)
    return out.groupBy("source", "reason", "hour_start").agg(F.count(F.lit(1)).alias("rejects"))


# Reference SQL (DuckDB) for the record-log reports.
OFFSET_GAPS_SQL = """
WITH o AS (
  SELECT DISTINCT 'video' AS source, "partition", "offset" FROM video_records
  UNION ALL SELECT DISTINCT 'metrics', "partition", "offset" FROM metric_records
  UNION ALL SELECT DISTINCT 'chat', "partition", "offset" FROM chat_records),
n AS (SELECT *, lead("offset") OVER (PARTITION BY source, "partition" ORDER BY "offset") AS next_offset FROM o)
SELECT source, "partition", "offset" AS after_offset, next_offset, next_offset - "offset" - 1 AS missing
FROM n WHERE next_offset - "offset" > 1
"""

RETRY_DUPLICATES_SQL = """
WITH r AS (SELECT DISTINCT "partition", "offset", key, value FROM video_records),
g AS (SELECT "partition", key, value, count(*) AS n FROM r GROUP BY ALL)
SELECT CAST(key AS VARCHAR) AS stream_id, CAST(sum(n) AS BIGINT) AS records, CAST(sum(n - 1) AS BIGINT) AS retried,
       CAST(sum((n - 1) * coalesce(octet_length(value), 0)) AS BIGINT) AS retried_bytes
FROM g GROUP BY 1
"""
