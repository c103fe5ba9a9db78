"""Embedding near-duplicates: a pivot-permutation index finds candidates, cosines decide."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidpulse.llm.graph import connected_components, star_labels
from vidpulse.session import materialize

VECTORS_PER_PIVOT = 48
MOST_PIVOTS = 4096
NEAREST = 8
SHARED = 2
TILE_ROWS = 1024


def _unit(vectors: pd.Series, width: int) -> np.ndarray:
    """Rows of length 1 in double precision; shorter vectors are filled up with zeros."""
    rows = np.zeros((len(vectors), width))
    for row, vector in zip(rows, vectors):
        row[:len(vector)] = vector
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def distinct_vectors(embeddings: DataFrame) -> DataFrame:
    """``node, copies, embedding`` for each different usable vector, ``node`` being its smallest id.

    Null and all-zero vectors, and those with null or non-finite parts, are not usable.
    """
    part = F.col("embedding")
    usable = (F.forall(part, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
              & F.exists(part, lambda x: x != 0) & F.col("vec_id").isNotNull())
    return embeddings.where(usable).groupBy("embedding").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))


def _apart(unit: np.ndarray, most: float) -> np.ndarray:
    """``unit`` without the rows whose cosine with an earlier row left is ``most`` or above."""
    left, chosen = np.ones(len(unit), bool), []
    for i, row in enumerate(unit):
        if left[i]:
            chosen.append(i)
            left &= unit @ row < most
    return unit[chosen]


def pivot_lists(vectors: DataFrame, width: int, count: int, threshold: float) -> DataFrame:
    """The inverted index: a row ``pivot, nearest, node, copies, embedding`` for each vector's nearest pivots.

    Pivots are a sample of the vectors, chosen by hash: one for every 48, and
    at most 4,096, so the driver and each task hold a bounded table of them.
    They lie at least twice as far apart as linked vectors may.  A crowd of
    near vectors, however large, so has few pivots, and its members share them.
    ``nearest`` lists a vector's pivots, the nearest first.
    """
    wanted = int(min(MOST_PIVOTS, max(NEAREST, count // VECTORS_PER_PIVOT)))
    chosen = vectors.orderBy(F.xxhash64("embedding"), "node").limit(wanted).select("embedding").toPandas()
    pivots = _apart(_unit(chosen["embedding"], width), np.cos(2 * np.arccos(threshold)))

    @F.pandas_udf("array<int>")
    def nearest(embedding: pd.Series) -> pd.Series:
        order = np.argsort(-(_unit(embedding, width) @ pivots.T), axis=1, kind="stable")
        return pd.Series(list(order[:, :NEAREST].astype(np.int32)), dtype=object)

    return vectors.withColumn("nearest", nearest("embedding")).withColumn("pivot", F.explode("nearest"))


def _links_of_tiles(width: int, threshold: float):
    def links(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        pivot, left, right = key
        unit = _unit(rows["embedding"], width)
        pivots, local = np.unique(np.array(rows["nearest"].tolist()), return_inverse=True)
        near = np.zeros((len(rows), len(pivots)), np.float32)
        np.put_along_axis(near, local.reshape(len(rows), -1), 1, axis=1)
        earlier = near[:, pivots < pivot]
        side = (rows["tile"] == right).to_numpy()
        a, b = (np.arange(len(rows)),) * 2 if left == right else (np.flatnonzero(~side), np.flatnonzero(side))
        # Vectors that share several pivots, each pair in the list of the first pivot they share.
        least = min(SHARED, near.shape[1], int(near[0].sum()))
        candidates = (near[a] @ near[b].T >= least) & (earlier[a] @ earlier[b].T == 0)
        found = candidates & (unit[a] @ unit[b].T >= threshold)
        if left == right:
            np.fill_diagonal(found, False)
        copies, nodes = rows["copies"].to_numpy(), rows["node"].to_numpy()
        links = np.zeros(len(rows), np.int64)
        links[a] += found @ copies[b]
        if left != right:
            links[b] += copies[a] @ found
        i, j = np.nonzero(found)
        order = np.argsort(nodes)
        place = np.argsort(order)
        label = nodes[order][star_labels(len(rows), place[a[i]], place[b[j]])[place]]
        met = links > 0
        return pd.DataFrame({"node": nodes[met], "links": links[met], "reaches": label[met]})

    return links


def near_duplicate_vectors(embeddings: DataFrame, threshold: float = 0.95) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` per row of ``embeddings(vec_id, embedding)``.

    Vectors are compared if they share at least two of their eight nearest
    pivots, and linked if their cosine is at least ``threshold``.  Equal
    vectors are indexed once and count as often as they occur.  Crowded
    lists are compared in tiles.  Unusable vectors (see ``distinct_vectors``)
    link with nothing.  Missing trailing parts count as zero.
    """
    vectors = materialize(distinct_vectors(embeddings.select("vec_id", "embedding")), "vectors")
    count, width = vectors.agg(F.count("*"), F.max(F.size("embedding"))).first()
    if not count:
        return embeddings.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    lists = materialize(pivot_lists(vectors, width, count, threshold), "pivot-lists")
    # One row per pivot, at most 4,096: small enough to broadcast.
    tiles = lists.groupBy("pivot").agg(F.ceil(F.count("*") / TILE_ROWS).cast("int").alias("tiles"))
    tiled = (lists.join(F.broadcast(tiles), "pivot").withColumn("tile", F.pmod(F.xxhash64("node"), "tiles").cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
             .withColumns({"left": F.least("tile", "other"), "right": F.greatest("tile", "other")}))
    found = materialize(
        tiled.select("pivot", "left", "right", "tile", "nearest", "node", "copies", "embedding")
        .groupBy("pivot", "left", "right")
        .applyInPandas(_links_of_tiles(width, threshold), "node long, links long, reaches long"), "vector-links")
    groups = connected_components(found.select(F.col("node").alias("a"), F.col("reaches").alias("b")))
    linked = found.groupBy("node").agg(F.sum("links").alias("links")).join(groups, "node")
    known = vectors.join(linked, "node", "left").select(
        F.col("embedding").alias("_embedding"), (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("component", "node").alias("component_id"))
    rows = embeddings.select("vec_id", F.when(F.col("vec_id").isNotNull(), F.col("embedding")).alias("embedding"))
    return (rows.join(known, F.col("embedding") == F.col("_embedding"), "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))
