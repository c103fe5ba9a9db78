"""Exact top-k search with whole documents as queries: BM25 over an inverted index per shard."""

from __future__ import annotations

import math
import re
from array import array
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from vidpulse.session import materialize

K1, B = 1.2, 0.75
SHARD_ROWS = 8192
ROUND_GROWTH = 4
#: Words of queries that go to the shards at once.
QUERY_WORDS_AT_ONCE = 10_000_000
QUERIES_PER_PRODUCT = 128
#: Words in more than this share of a shard's documents are scored by matrix product, others by their postings.
FREQUENT = 0.08
WORDS_AT_ONCE = 300_000

_WORDS = re.compile(r"\w+").findall


def words_of(text: str | None) -> list[str]:
    return _WORDS((text or "").lower())


def document_frequencies(docs: DataFrame) -> DataFrame:
    """``word, df`` over all documents; the empty word has their number and, as ``df`` of ``null``, their words."""
    def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: Counter = Counter()
        total = 0
        for frame in frames:
            for text in frame["text"]:
                words = words_of(text)
                total += len(words)
                seen.update({""}.union(words))
                if len(seen) > WORDS_AT_ONCE:
                    yield pd.DataFrame({"word": list(seen), "df": list(seen.values())})
                    seen.clear()
        yield pd.DataFrame({"word": [*seen, None], "df": [*seen.values(), total]})

    return docs.select("text").mapInPandas(count, "word string, df long").groupBy("word").agg(F.sum("df").alias("df"))


def query_words(docs: DataFrame, frequencies: DataFrame, documents: int) -> DataFrame:
    """``query_id, words, weights``: hashes and weights of each document's different words that others have too."""
    def split(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = [(query, word) for query, text in zip(frame["doc_id"], frame["text"]) for word in set(words_of(text))]
            yield pd.DataFrame(rows, columns=["query_id", "word"])

    found = docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(split, "query_id long, word string").distinct()
    idf = F.log(1 + (documents - F.col("df") + 0.5) / (F.col("df") + 0.5))
    return (found.join(frequencies.where("df > 1"), "word").groupBy("query_id")
            .agg(F.collect_list(F.xxhash64("word")).alias("words"), F.collect_list(idf).alias("weights")))


class Queries:
    """Queries by number, and their words as places in a sorted list of hashes."""

    def __init__(self, asked: DataFrame):
        table = asked.select("query_id", "words", "weights").toArrow().combine_chunks()
        self.ids = table["query_id"].to_numpy()
        lists = table["words"].combine_chunks()
        self.hashes, first, self.words = np.unique(lists.flatten().to_numpy(), return_index=True, return_inverse=True)
        self.words = self.words.astype(np.int32)
        self.weights = table["weights"].combine_chunks().flatten().to_numpy()[first]
        self.bounds = np.append(0, np.cumsum(lists.value_lengths().to_numpy()))

    def parts(self) -> Iterator[tuple[slice, list[np.ndarray]]]:
        """A few queries at a time, with the words of each."""
        for start in range(0, len(self.ids), QUERIES_PER_PRODUCT):
            bounds = self.bounds[start:start + QUERIES_PER_PRODUCT + 1]
            yield slice(start, start + len(bounds) - 1), [self.words[a:b] for a, b in zip(bounds, bounds[1:])]


class Shard:
    """Inverted index of some documents for the words of ``queries``; frequent words are rows of a matrix."""

    def __init__(self, texts: Iterable[str | None], queries: Queries, average: float):
        number: defaultdict[str, int] = defaultdict(count().__next__)
        words, times, sizes, lengths = array("i"), array("i"), [], []
        for text in texts:
            found = Counter(words_of(text))
            words.extend(map(number.__getitem__, found))
            times.extend(found.values())
            sizes.append(len(found))
            lengths.append(found.total())
        self.documents = len(sizes)
        hashes = np.array([xxhash.xxh64_intdigest(word, 42) for word in number], np.uint64).view(np.int64)
        place = np.searchsorted(queries.hashes, hashes)
        place[queries.hashes.take(place, mode="clip") != hashes] = -1
        word = place[np.frombuffer(words, np.int32)]
        order = np.argsort(word, kind="stable")[np.count_nonzero(word < 0):]
        word, tf, self.docs = word[order], np.frombuffer(times, np.int32)[order], np.repeat(np.arange(self.documents), sizes)[order]
        norm = K1 * (1 - B + B * np.array(lengths) / average)
        self.scores = queries.weights[word] * tf * (K1 + 1) / (tf + norm[self.docs])
        self.sizes = np.bincount(word, minlength=len(queries.hashes))
        self.starts = np.cumsum(self.sizes) - self.sizes
        frequent = np.flatnonzero(self.sizes > FREQUENT * self.documents)
        self.row = np.full(len(self.sizes), len(frequent))  # the last row is empty, for all other words
        self.row[frequent] = np.arange(len(frequent))
        self.matrix = np.zeros((len(frequent) + 1, self.documents))
        dense = self.row[word] < len(frequent)
        self.matrix[self.row[word[dense]], self.docs[dense]] = self.scores[dense]
        self.sizes[frequent] = 0

    def score(self, asked: list[np.ndarray]) -> np.ndarray:
        """Every document's score for each query, a list of words."""
        has = np.zeros((len(asked), len(self.matrix)))
        for row, words in zip(has, asked):
            row[self.row[words]] = 1
        total = has @ self.matrix
        for row, words in zip(total, asked):
            sizes = self.sizes[words]
            ends = np.cumsum(sizes)
            at = np.repeat(self.starts[words] - ends + sizes, sizes) + np.arange(ends[-1])
            row += np.bincount(self.docs[at], self.scores[at], self.documents)
        return total


def best_documents(scores: np.ndarray, k: int, least: float = 0.0) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best documents that reach ``least``, and their scores; equal scores prefer lower numbers.

    Scores are rounded to nine decimals, as sums of the same numbers may
    differ behind them.
    """
    found = np.flatnonzero(scores >= max(least - 1e-9, 1e-12))
    if len(found) > k:
        found = found[scores[found] >= np.partition(scores[found], -k)[-k] - 1e-9]
    rounded = scores[found].round(9)
    best = np.argsort(-rounded, kind="stable")[:k]
    return found[best], rounded[best]


def _search_shards(queries, least, average: float, k: int):
    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        asked = queries.value
        for rows in _shards(frames):
            rows = rows.sort_values("doc_id")
            ids, shard = rows["doc_id"].to_numpy(), Shard(rows["text"], asked, average)
            for some, words in asked.parts():
                found = [best_documents(scores, k, reached) for scores, reached in zip(shard.score(words), least.value[some])]
                best, scores = map(np.concatenate, zip(*found))
                yield pd.DataFrame({"query_id": np.repeat(asked.ids[some], [len(b) for b, _ in found]), "doc_id": ids[best], "score": scores})

    return search


def _shards(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    held: list[pd.DataFrame] = []
    for frame in frames:
        held.append(frame)
        if sum(map(len, held)) >= SHARD_ROWS:
            yield pd.concat(held)
            held = []
    if held:
        yield pd.concat(held)


def _best(found: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(W.partitionBy("query_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def _rounds(docs: DataFrame, documents: int) -> list[DataFrame]:
    """``docs`` in parts by a hash of their id: one shard, then each time three times all before."""
    place = F.pmod(F.xxhash64(F.lit("round"), "doc_id"), F.lit(1 << 30))
    rounds, start, size = [], 0, SHARD_ROWS
    while size * 2 < documents:
        end = int((1 << 30) * size / documents)
        rounds.append(docs.where((place >= start) & (place < end)).repartition(max(1, round((end - start) / (1 << 30) * documents / SHARD_ROWS))))
        start, size = end, size * ROUND_GROWTH
    return [*rounds, docs.where(place >= start)]


def similar_documents(docs: DataFrame, asking: DataFrame, k: int = 10) -> DataFrame:
    """``query_id, rank, doc_id, score``: the ``k`` best documents for each one of ``asking``, by BM25.

    A query is every different word of a document's whole text that another
    document has too.  Each shard of ``docs`` is indexed for the queries'
    words and scored in full; as scores use the statistics of all documents,
    the best of the shards are the best of all.  Shards are searched in
    rounds that grow: each returns only what reaches a query's k-th best score
    of the rounds before, so a query's results don't multiply with the shards.
    Ties go to the smaller id.  Queries go to the shards in parts of at most
    about ten million words, whatever their number.  Rows without an id are neither asked for nor
    found; a document whose words nobody else has, or none, finds nothing.
    """
    spark = docs.sparkSession
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    frequencies = materialize(document_frequencies(docs), "document-frequencies")
    totals = {row.word: row.df for row in frequencies.where("word is null or word = ''").collect()}
    documents = totals.get("") or 1
    average = max(1.0, (totals.get(None) or 0) / documents)
    queries = materialize(query_words(asking.where("doc_id is not null"), frequencies.where("word <> ''"), documents)
                          .withColumn("part", F.pmod(F.xxhash64("query_id"), F.lit(1 << 20))), "queries")
    parts = math.ceil((queries.agg(F.sum(F.size("words"))).first()[0] or 0) / QUERY_WORDS_AT_ONCE * 1.1)
    merged = spark.createDataFrame([], "query_id long, rank int, doc_id long, score double")
    for part in range(parts):
        asked = Queries(queries.where(F.col("part") % parts == part))
        if not len(asked.ids):
            continue
        sent = spark.sparkContext.broadcast(asked)
        least, best = np.zeros(len(asked.ids)), None
        for shards in _rounds(docs, documents):
            if best is not None:
                reached = best.where(F.col("rank") == k).select("query_id", "score").toArrow().to_pandas()
                least = reached.set_index("query_id")["score"].reindex(asked.ids).fillna(0.0).to_numpy()
            reach = spark.sparkContext.broadcast(least)
            found = shards.mapInPandas(_search_shards(sent, reach, average, k), "query_id long, doc_id long, score double")
            best = materialize(_best(found if best is None else found.union(best.drop("rank")), k), "best-found")
            reach.destroy()
        sent.destroy()
        merged = merged.union(best.select("query_id", "rank", "doc_id", "score"))
    return merged
