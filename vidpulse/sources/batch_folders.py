"""Tables written by micro-batches: a folder per batch, merged as they add up.

A stream that stores a few rows every few seconds would leave a table of
countless small files.  Every 32 batches their folders are rewritten as one,
every 32 of those as one again, so the number of folders to read grows with
the logarithm of the number of batches.  A merged folder counts from the
moment it is complete, and what it covers no longer does, so a stop at any
point loses and repeats no row.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from vidpulse.sources.sinks import list_folder, remove_folder, table_exists

BATCH = "_batch"
_NAME = re.compile(rf"{BATCH}=(.+)-(\d+)(?:_(\d+))?")


def _span(folder: str) -> tuple[str, int, int] | None:
    """The query, first and last batch of a folder; none for files and folders of other writers."""
    found = _NAME.fullmatch(folder.rpartition("/")[2])
    return (found[1], int(found[2]), int(found[3] or found[2])) if found else None


def _within(inner: tuple[str, int, int], outer: tuple[str, int, int]) -> bool:
    return inner[0] == outer[0] and outer[1] <= inner[1] and inner[2] <= outer[2]


def current_folders(spark: SparkSession, path: str) -> list[str]:
    """What holds the rows of the table at ``path``: older files, batches, and complete merged folders instead of their parts."""
    if not table_exists(spark, path):
        return []
    found = {p: _span(p) for p in list_folder(spark, path)
             if not re.match(r"[._]", name := p.rpartition("/")[2]) or name.startswith(f"{BATCH}=")}
    merged = {p: s for p, s in found.items() if s and s[1] < s[2]}
    complete = [s for p, s in merged.items() if table_exists(spark, f"{p}/_SUCCESS")]
    return [p for p, s in found.items()
            if s is None or (p not in merged or s in complete) and not any(s != c and _within(s, c) for c in complete)]


def read_folders(spark: SparkSession, folders: list[str], schema: StructType) -> DataFrame:
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(*folders)


class BatchFolders:
    """Writes the micro-batches of one run of a query into the table at ``path``."""

    def __init__(self, path: str, schema: StructType, merge_every: int = 32):
        self.path, self.schema, self.merge_every = path, schema, merge_every
        self._made: set[str] = set()
        self._replaced: list[str] = []

    def _folder(self, query: str, first: int, last: int) -> str:
        return f"{self.path.rstrip('/')}/{BATCH}={query}-{first}" + (f"_{last}" if last > first else "")

    def write(self, rows: DataFrame, query: str, number: int) -> None:
        """Store a batch; repeated after a failure, it replaces its own rows."""
        self._merge(rows.sparkSession, query, number)
        self._write(rows, self._folder(query, number, number))

    def _write(self, rows: DataFrame, folder: str) -> None:
        rows.write.mode("overwrite").parquet(folder)
        self._made.add(folder.rpartition("/")[2])

    def _merge(self, spark: SparkSession, query: str, number: int) -> None:
        """Merge full sets of batches before ``number``; all of them are committed by now.

        What a set replaces is removed at the next merge, when nobody reads it
        any more, if this run wrote it; folders of earlier runs stay, unread.
        """
        span = self.merge_every
        while number and number % span == 0:
            target = self._folder(query, number - span, number - 1)
            if not table_exists(spark, f"{target}/_SUCCESS"):
                whole = (query, number - span, number - 1)
                parts = [p for p in current_folders(spark, self.path) if (s := _span(p)) and s != whole and _within(s, whole)]
                self._write(read_folders(spark, parts, self.schema).hint("rebalance"), target)
                if span == self.merge_every:
                    for folder in self._replaced:
                        remove_folder(spark, folder)
                    self._replaced = []
                self._replaced += [p for p in parts if p.rpartition("/")[2] in self._made]
            span *= self.merge_every
