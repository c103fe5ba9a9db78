"""SimHash near-duplicates: an exact comparison of all fingerprints, tile by tile."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, product

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vidpulse.llm.batches import rows_per_batch
from vidpulse.llm.graph import connected_components, star_labels
from vidpulse.session import materialize

QUARTERS = 4
CHUNK = 1 << 16
ROWS_AT_ONCE = 1024


def fingerprint_text(text: str | None, shingle: int = 3) -> int:
    """64-bit SimHash of a text's word shingles.

    A-Z are lower-cased and words are runs without ASCII white space.  Each
    shingle votes with its XXH64 (seed 42), repeats included; a bit is set if
    over half the votes have it.  A text of fewer words is one shingle; one
    without words, or null, has fingerprint zero.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    width = min(shingle, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width))))
    total, votes = 0, np.zeros(64, np.int64)
    while len(hashes := np.array([xxhash.xxh64_intdigest(s, 42) for s in islice(shingles, CHUNK)], "<u8")):
        total += len(hashes)
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(votes * 2 > total, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """``doc_id, key, fp`` for every row: a hash of id and text, and the fingerprint (signed 64-bit)."""
    @F.pandas_udf("long")
    def fp(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_text(t, shingle) for t in texts], dtype="int64")

    return docs.select("doc_id", F.xxhash64("doc_id", "text").alias("key"), fp("text").alias("fp"))


def _quarter_bits(fp: Column) -> list[Column]:
    return [F.bit_count(F.shiftrightunsigned(fp, 16 * i).bitwiseAND(F.lit(0xFFFF))) for i in range(QUARTERS)]


def _links_of_tiles(radius: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for left, right in zip(batch.column("left"), batch.column("right")):
                a, b = (side.values.to_numpy(zero_copy_only=False).view(np.uint64) for side in (left, right))
                hits = [(i + rows, columns) for i in range(0, len(a), ROWS_AT_ONCE)
                        for rows, columns in [np.nonzero(np.bitwise_count(a[i:i + ROWS_AT_ONCE, None] ^ b) <= radius)]
                        if len(rows)]
                if hits:
                    rows, columns = map(np.concatenate, zip(*hits))
                    labels = star_labels(len(a) + len(b), rows, columns + len(a))
                    every = np.concatenate([a, b]).view(np.int64)
                    linked = every != every[labels]
                    found.append((every[linked], every[labels][linked]))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)], ["a", "b"])

    return compare


def fingerprint_links(distinct: DataFrame, radius: int = 3, tile_rows: int = 2048) -> DataFrame:
    """Links ``a, b`` that join all fingerprints ``fp`` within ``radius`` differing bits.

    Two fingerprints differ in at least as many bits as their population
    counts do, in the whole and summed over the four 16-bit quarters.  So
    fingerprints are packed into tiles by the counts of their quarters, and
    only pairs of tiles whose counts are within the radius are compared, in
    full, with exclusive-or and bit counts.  A crowded cell is dealt into
    several tiles, so one task never holds more than two tiles.  Each pair of
    tiles returns stars, not all its pairs: components stay the same.
    """
    side = 16 + 1
    parts = _quarter_bits(F.col("fp"))
    cell = parts[0] + side * (parts[1] + side * (parts[2] + side * parts[3]))
    celled = distinct.select("fp", cell.alias("cell"))
    # At most 17^4 rows, whatever the number of documents, so it may be broadcast.
    tiles_of = materialize(celled.groupBy("cell").agg(F.ceil(F.count("*") / tile_rows).cast("int").alias("tiles")), "cells")
    tiles = materialize(
        celled.join(F.broadcast(tiles_of), "cell")
        .groupBy("cell", F.pmod(F.xxhash64("fp"), "tiles").cast("int").alias("tile"))
        .agg(F.collect_list("fp").alias("fps")), "tiles")
    steps = [s for s in product(range(-radius, radius + 1), repeat=QUARTERS)
             if sum(map(abs, s)) <= radius and s[::-1] >= (0,) * QUARTERS]
    digits = [F.pmod(F.floor(F.col("cell") / side**i), F.lit(side)).cast("int") for i in range(QUARTERS)]
    near = F.array(*(F.when(_all((d + k).between(0, side - 1) for d, k in zip(digits, s) if k),
                            F.col("cell") + sum(k * side**i for i, k in enumerate(s))) for s in steps))
    pairs = (
        tiles.select("cell", "tile", F.explode(F.array_compact(near)).alias("other_cell"), F.col("fps").alias("left"))
        .join(F.broadcast(tiles_of.toDF("other_cell", "tiles")), "other_cell")
        .withColumn("other_tile", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .where("other_cell <> cell or other_tile >= tile"))
    right = tiles.toDF("other_cell", "other_tile", "right")
    joined = pairs.join(right, ["other_cell", "other_tile"]).select("left", "right")
    return joined.mapInArrow(_links_of_tiles(radius), "a long, b long")


def _all(conditions) -> Column:
    result = F.lit(True)
    for condition in conditions:
        result = result & condition
    return result


def _rooted(prints: DataFrame, radius: int) -> DataFrame:
    """``fp, first, root`` per fingerprint: its first row, and the fingerprint that its group is known by.

    Rows are ordered by id, those without one last, then by their hash.
    """
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "key")
    first = materialize(prints.groupBy("fp").agg(F.min(row).alias("first")), "distinct-fingerprints")
    groups = connected_components(fingerprint_links(first.select("fp"), radius)).toDF("fp", "root")
    return first.join(groups, "fp", "left").select("fp", "first", F.coalesce("root", "fp").alias("root"))


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """``doc_id, fp, component_id`` per row: the smallest ``doc_id`` reachable over links.

    Rows with equal fingerprints are linked, texts without words among them.
    Null ids take part but never name a component unless it has no other id;
    repeated rows each get their row.  An empty table gives no rows.
    """
    with rows_per_batch(docs.sparkSession, 512):  # a row may hold a long text, or two full tiles
        prints = materialize(fingerprints(docs, shingle), "fingerprints")
        rooted = _rooted(prints, radius)
    smallest = rooted.groupBy("root").agg(F.min("first")["doc_id"].alias("component_id"))
    named = rooted.join(smallest, "root").select("fp", "component_id")
    return prints.join(named, "fp").select("doc_id", "fp", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """``docs`` with one document left of each group: the one with the smallest id.

    Of equal rows one stays.  Each row is in the group of its own text, also
    if it has no id or shares it; a row without an id stays only if its group
    has no id at all.
    """
    with rows_per_batch(docs.sparkSession, 512):  # as in near_duplicates
        rooted = _rooted(materialize(fingerprints(docs, shingle), "fingerprints"), radius)
        kept = materialize(rooted.groupBy("root").agg(F.min("first")["key"].alias("_kept")).select("_kept"), "kept")
    return docs.join(kept, F.xxhash64(docs["doc_id"], docs["text"]) == kept["_kept"], "left_semi").dropDuplicates(["doc_id", "text"])
