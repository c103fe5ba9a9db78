"""What the document operators share: sums over partitions, folds, and per-worker models."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ROWS_PER_BATCH = "spark.sql.execution.arrow.maxRecordsPerBatch"


@lru_cache(maxsize=4)
def each_worker(build: Callable, description: str):
    """``build(description)``, made once in each Python worker and kept for its later tasks."""
    return build(description)


@contextmanager
def rows_per_batch(spark: SparkSession, rows: int) -> Iterator[None]:
    """Send Python at most ``rows`` rows at a time to what runs inside the block."""
    before = spark.conf.get(ROWS_PER_BATCH)
    spark.conf.set(ROWS_PER_BATCH, str(min(rows, int(before) if int(before) > 0 else rows)))
    try:
        yield
    finally:
        spark.conf.set(ROWS_PER_BATCH, before)


def partition_sums(rows: DataFrame, measure: Callable[[pd.DataFrame], np.ndarray], shape: tuple[int, ...]) -> np.ndarray:
    """The sum of ``measure(batch)`` over all rows, an array of ``shape``.

    Tasks add up their own batches; Spark adds the tasks' cells.  The driver
    gets one array of a fixed shape, however many rows there are.
    """
    def sums(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(shape)
        for frame in frames:
            total += measure(frame)
        cells = np.flatnonzero(total)
        yield pd.DataFrame({"cell": cells, "value": total.ravel()[cells]})

    cells = rows.mapInPandas(sums, "cell long, value double").groupBy("cell").agg(F.sum("value").alias("value")).toPandas()
    result = np.zeros(int(np.prod(shape)))
    result[cells["cell"].to_numpy(np.int64)] = cells["value"].to_numpy(np.float64)
    return result.reshape(shape)


def fold(doc_id: Column) -> Column:
    """0 to 4, by the CRC-32 of the id as text; fold 0 is held out.  Null ids are in fold 0."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 5
