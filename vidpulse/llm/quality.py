"""Document quality: kernel ridge scores over text statistics, calibrated to probabilities."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidpulse.llm.batches import fold, partition_sums
from vidpulse.session import materialize

BINS = 1000
CALIBRATION_FOLD = 1
STATISTICS = ["log_bytes", "upper", "digits", "stops", "bars", "marks", "other_symbols", "non_ascii",
              "lines", "word_length", "distinct_words", "marked_words", "shouted_words", "distinct_lines"]


def text_statistics(text: str | None) -> list[float]:
    """The numbers named in ``STATISTICS`` for a whole text; zeros for a null or empty one."""
    data = (text or "").encode("utf-8", "replace")
    if not data:
        return [0.0] * len(STATISTICS)
    counts = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    share = lambda codes: counts[list(codes)].sum() / len(data)
    words, lines = data.split(), data.split(b"\n")
    n = max(1, len(words))
    symbols = set(range(33, 127)) - set(b"0123456789.,;:'\"|!?()-") - set(range(65, 91)) - set(range(97, 123))
    return [
        np.log1p(len(data)), share(range(65, 91)), share(range(48, 58)), share(b".,;:"), share(b"|"), share(b"!?"),
        share(symbols), counts[128:].sum() / len(data), len(lines) / n, (len(data) - len(words)) / n,
        len(set(words)) / n, sum(not w[-1:].isalnum() for w in words) / n, sum(w.isupper() for w in words) / n,
        len(set(lines)) / len(lines),
    ]


def document_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id, stats`` per row."""
    @F.pandas_udf("array<double>")
    def stats(texts: pd.Series) -> pd.Series:
        return pd.Series([text_statistics(t) for t in texts], dtype=object)

    return docs.select("doc_id", stats("text").alias("stats"))


class KernelRidge:
    """Ridge regression on random Fourier features, then isotonic calibration.

    The features' inner products approximate a Gaussian kernel over
    standardised statistics.  Without labels of both kinds every score is the
    mean label, or 0.5 if there is none.
    """

    def __init__(self, features: int = 256, width: float = 3.0, ridge: float = 1.0, seed: int = 7):
        draw = np.random.default_rng(seed)
        self.directions = draw.normal(0, 1 / width, (len(STATISTICS), features))
        self.phases = draw.uniform(0, 2 * np.pi, features)
        self.ridge = ridge
        self.mean, self.scale = np.zeros(len(STATISTICS)), np.ones(len(STATISTICS))
        self.weights = np.zeros(features + 1)
        self.steps = (np.array([0.0]), np.array([0.5]))

    def features(self, stats: pd.Series) -> np.ndarray:
        x = np.clip((np.array(stats.tolist()).reshape(-1, len(STATISTICS)) - self.mean) / self.scale, -6, 6)
        waves = np.sqrt(2 / len(self.phases)) * np.cos(x @ self.directions + self.phases)
        return np.column_stack([waves, np.ones(len(x))])

    def raw(self, stats: pd.Series) -> np.ndarray:
        return self.features(stats) @ self.weights

    def score(self, stats: pd.Series) -> np.ndarray:
        return np.interp(self.raw(stats), *self.steps)

    def fit(self, labelled: DataFrame) -> KernelRidge:
        """Learn from ``stats, label, fold``; one fold calibrates, the others fit."""
        n = len(STATISTICS)
        sums = partition_sums(labelled, lambda rows: _moments(np.array(rows["stats"].tolist()).reshape(-1, n)), (3, n))
        count = max(1.0, sums[0, 0])
        self.mean = sums[1] / count
        self.scale = np.sqrt(np.maximum(sums[2] / count - self.mean**2, 1e-12))
        size = len(self.weights) + 1

        def normal(rows: pd.DataFrame) -> np.ndarray:
            design = np.column_stack([self.features(rows["stats"]), rows["label"]])
            return design.T @ design

        equations = partition_sums(labelled.where(F.col("fold") != CALIBRATION_FOLD), normal, (size, size))
        self.weights = np.linalg.solve(equations[:-1, :-1] + self.ridge * np.eye(size - 1), equations[:-1, -1])

        def binned(rows: pd.DataFrame) -> np.ndarray:
            bins = np.clip((self.raw(rows["stats"]) + 1) * BINS / 3, 0, BINS - 1).astype(int)
            return np.stack([np.bincount(bins, minlength=BINS), np.bincount(bins, rows["label"], BINS)])

        seen, positive = partition_sums(labelled.where(F.col("fold") == CALIBRATION_FOLD), binned, (2, BINS))
        if seen.sum():
            used = np.flatnonzero(seen)
            # One label of each kind is added, so that no score is certain.
            self.steps = ((used + 0.5) * 3 / BINS - 1, isotonic(positive[used] / seen[used], seen[used]))
        elif equations[-2, -2]:
            self.steps = (np.array([0.0]), np.array([equations[-2, -1] / equations[-2, -2]]))
        return self


def _moments(x: np.ndarray) -> np.ndarray:
    return np.stack([np.full(x.shape[1], len(x)), x.sum(axis=0), (x**2).sum(axis=0)])


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The non-decreasing sequence nearest to ``values`` in weighted squares."""
    blocks: list[list[float]] = []
    for value, weight in zip(values, weights):
        blocks.append([value, weight, 1])
        while len(blocks) > 1 and blocks[-2][0] >= blocks[-1][0]:
            v, w, n = blocks.pop()
            blocks[-1] = [(blocks[-1][0] * blocks[-1][1] + v * w) / (blocks[-1][1] + w), blocks[-1][1] + w, blocks[-1][2] + n]
    return np.repeat([b[0] for b in blocks], [b[2] for b in blocks])


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """``doc_id, held_out, score, predicted`` per row of ``docs``.

    ``labels`` has ``doc_id, quality``; rows of fold 0 and null labels are
    never learned from.  Scores depend on the whole text alone, so repeated
    rows and ties get equal scores.  Null and empty texts are scored like any
    other.
    """
    stats = materialize(document_statistics(docs).withColumn("fold", fold(F.col("doc_id"))), "text-statistics")
    known = labels.where("quality is not null").select("doc_id", F.col("quality").cast("double").alias("label"))
    model = KernelRidge().fit(stats.where("fold <> 0").join(known, "doc_id"))

    @F.pandas_udf("double")
    def score(stats: pd.Series) -> pd.Series:
        return pd.Series(model.score(stats))

    scored = stats.select("doc_id", (F.col("fold") == 0).alias("held_out"), score("stats").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
