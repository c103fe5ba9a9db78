"""Secret scans: fixed patterns, and random strings told from identifiers by two Markov models."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidpulse.llm.batches import partition_sums, rows_per_batch

KINDS = ["assign", "access", "hex", "random"]
LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-="
EDGE = len(LETTERS)
SHORTEST = 20
#: What identifiers in code are often made of.
NAME_PARTS = """
    get set add is has to from by id name key value type list map index item user file path data text time date
    count size node element event handler listener service client server request response config manager factory
    builder default error message status update create delete remove read write load save parse format test util
    common internal public package module version string number object array example com org www http html
""".split()

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")
_STRINGS = re.compile(r"[A-Za-z0-9+/_=-]{%d,}" % SHORTEST)
_NAMES = re.compile(r"[A-Za-z0-9+/_=-]{4,}")
_CODES = np.full(256, EDGE)
_CODES[list(LETTERS.encode())] = np.arange(len(LETTERS))


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """``start, kind, end`` of credentials in assignments, access key ids and long hexadecimal strings."""
    return [
        *((m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8),
        *((m.start(), 1, m.end()) for m in _ACCESS.finditer(text)),
        *((m.start(), 2, m.end()) for m in _HEX.finditer(text)),
    ]


def letter_pairs(texts: list[str]) -> np.ndarray:
    """How often each character follows each other one inside texts; all others count as an edge."""
    codes = _CODES[np.frombuffer("\n".join(texts).encode("ascii", "replace"), np.uint8)]
    return np.bincount(codes[:-1] * (EDGE + 1) + codes[1:], minlength=(EDGE + 1) ** 2).reshape(EDGE + 1, EDGE + 1).astype(float)


class RandomStrings:
    """Log-likelihood ratio of "random string" to "ordinary identifier", by character pairs."""

    def __init__(self, random: np.ndarray, ordinary: np.ndarray):
        self.ratio = np.log(self._chances(random)) - np.log(self._chances(ordinary))

    @staticmethod
    def _chances(pairs: np.ndarray) -> np.ndarray:
        """Rows of a Markov chain; unseen pairs fall back on how common each character is."""
        inner = pairs[:EDGE, :EDGE]
        common = (inner.sum(axis=0) + 1) / (inner.sum() + EDGE)
        return (inner + 20 * common) / (inner.sum(axis=1, keepdims=True) + 20)

    def __call__(self, string: str) -> float:
        codes = _CODES[np.frombuffer(string.encode(), np.uint8)]
        return float(self.ratio[codes[:-1], codes[1:]].sum())

    def spans(self, text: str, least: float) -> list[tuple[int, int, int]]:
        return [(m.start(), 3, m.end()) for m in _STRINGS.finditer(text) if self(m[0]) >= least]


def labelled_samples(docs: DataFrame) -> DataFrame:
    """``text, random``: values that fixed patterns prove to be secrets, and, a line each, the words and names around them."""
    def samples(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for text in frame["text"].dropna():
                at, between = 0, []
                for start, _, end in sorted(pattern_spans(text)):
                    if start >= at:
                        between.append(text[at:start])
                        rows.append((re.split(r"[\x20:=\"']", text[start:end])[-1], 1))
                        at = end
                rows.append(("\n".join(name for part in [*between, text[at:]] for name in _NAMES.findall(part)), 0))
            yield pd.DataFrame(rows, columns=["text", "random"])

    return docs.select("text").mapInPandas(samples, "text string, random int")


def generated_samples(count: int = 4000, length: int = 40, seed: int = 11) -> np.ndarray:
    """Character pairs of made identifiers and made random strings, for alphabets that no text shows."""
    draw = np.random.default_rng(seed)
    letters = np.array(list(LETTERS))
    alphabets = [letters[:-1], letters[:62], letters[26:62]]  # encoded keys; letters and digits; one case and digits
    random = ["".join(draw.choice(alphabet, length)) for alphabet in alphabets for _ in range(count)]
    styles = ["_".join, "-".join, "/".join, lambda w: "_".join(w).upper(), lambda w: "".join(map(str.title, w))]
    names = [style(draw.choice(NAME_PARTS, 6).tolist()) for style in styles for _ in range(count)]
    rulers = [letter * length for letter in "-=_/" for _ in range(count // 4)]
    return np.stack([letter_pairs(names + rulers), letter_pairs(random)])


def train_random_strings(samples: DataFrame) -> RandomStrings:
    """Fit both models to all ``text, random`` samples.

    Samples from texts weigh as much as made ones, however many there are, so
    the models do not drift as a corpus grows.
    """
    def pairs(rows: pd.DataFrame) -> np.ndarray:
        return np.stack([letter_pairs(rows["text"][rows["random"] == label].tolist()) for label in (0, 1)])

    made = generated_samples()
    found = partition_sums(samples, pairs, made.shape)
    found[:, EDGE, :] = found[:, :, EDGE] = 0  # edges are not counted, and there is one more for each task
    weight = made[:, :EDGE, :EDGE].sum(axis=(1, 2)) / np.maximum(found.sum(axis=(1, 2)), 1)
    ordinary, random = made + found * weight[:, None, None]
    return RandomStrings(random, ordinary)


def scan_secrets(docs: DataFrame, least_ratio: float = 40.0) -> DataFrame:
    """``doc_id, spans`` per row, an array of ``kind, start, end`` by start, then kind.

    Offsets are code points of the whole text, ends exclusive.  ``random``
    spans are strings of 20 or more letters, digits and ``+/_=-`` whose
    log-likelihood ratio is at least ``least_ratio`` nats, fixed patterns or
    not.  Null and empty texts have no spans; repeated rows have equal ones.
    """
    with rows_per_batch(docs.sparkSession, 1024):  # whole texts, and all their words once more
        model = train_random_strings(labelled_samples(docs))

    @F.pandas_udf("array<struct<kind:string,start:int,end:int>>")
    def spans(texts: pd.Series) -> pd.Series:
        found = (sorted(pattern_spans(t) + model.spans(t, least_ratio)) if t else [] for t in texts)
        return pd.Series([[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in f] for f in found], dtype=object)

    return docs.select("doc_id", spans("text").alias("spans"))
