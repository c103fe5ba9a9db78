"""Linking copies: spanning stars inside one task, connected components across tasks."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidpulse.session import materialize


def star_labels(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For ``n`` nodes and links ``left[i] - right[i]``, the smallest node each one reaches.

    A task that finds millions of links among a few thousand nodes passes on
    only ``(node, label)``: the same components from at most ``n`` links.
    """
    labels = np.arange(n)
    while len(left):
        a, b = labels[left], labels[right]
        apart = a != b
        left, right, a, b = left[apart], right[apart], a[apart], b[apart]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(labels, jumped := labels[labels]):
            labels = jumped
    return labels


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links(a, b)``; the component is its smallest node.

    Alternates large-star and small-star steps: each node's larger neighbours
    move to its smallest neighbour, then the smaller ones do.  The number of
    steps grows with the logarithm of the longest chain.  Every step is an
    aggregate and a join over links and is written to the shared folder, so a
    lost executor never replays earlier steps.  No links: no rows.
    """
    edges = materialize(
        links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component"))
        .where("node <> component").distinct(), "links")
    state = _digest(edges)
    while state[0]:
        both = edges.union(edges.select("component", "node")).toDF("u", "v")
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))
        # Many neighbours of a node share their smallest one: one row is enough, and none of them crowds a task.
        large = both.join(lowest, "u").where("v > u").select(F.col("v").alias("node"), F.col("low").alias("up")).distinct()
        nearest = large.groupBy("node").agg(F.min("up").alias("low"))
        small = large.join(nearest, "node").where("up <> low").select("up", "low")
        edges = materialize(small.union(nearest).toDF("node", "component").distinct(), "links")
        previous, state = state, _digest(edges)
        if state == previous:
            break
    roots = edges.select(F.col("component").alias("node"), "component").distinct()
    return edges.union(roots)


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "component"))).first())
