"""Toxicity by weak supervision: many voters, a label model over them, a classifier on its labels."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidpulse.llm.batches import fold, partition_sums
from vidpulse.llm.graph import star_labels
from vidpulse.session import materialize

#: General insults; each language's list is a voter.
INSULTS = {
    "en": "idiot moron stupid loser scum trash pathetic worthless disgusting clown imbecile jerk vermin".split(),
    "de": "dummkopf trottel abschaum versager widerlich arschloch".split(),
    "fr": "imbécile crétin connard ordure minable dégoûtant débile".split(),
    "es": "idiota imbécil estúpido basura asqueroso payaso escoria".split(),
}
#: Attacks that need no single word.
PATTERNS = [
    r"\b(?:go away|shut up|get lost|drop dead|nobody likes you|hate you)\b",
    r"\byou(?:'re| are| all are)? (?:an? |such an? |so )?(?:" + "|".join(INSULTS["en"]) + r")s?\b",
]
#: Words that labelled texts show to be toxic are dealt to this many voters, the surest to the first.
LEARNED_VOTERS = 24
VOTERS = LEARNED_VOTERS + len(INSULTS) + len(PATTERNS)
#: Known labels of this fold rate the voters; those of higher folds give them their words.
RATES_FOLD = 1

_WORDS = re.compile(r"[^\W\d_]+").findall
_PATTERNS = [re.compile(p) for p in PATTERNS]


def learned_words(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000, most: int = 2400,
                  least: int = 4, least_share: float = 0.005, least_ratio: float = 10.0) -> list[str]:
    """Words found far more often in texts labelled toxic than in others, surest first.

    Reads the whole texts of at most about ``sample_rows`` labelled
    documents, chosen by a hash of their ids.  A word counts once for each
    different word after it, so that copies of a toxic text do not make all
    of its words look toxic.  It must count ``least`` times in toxic texts and
    ``least_share`` times their number, at ``least_ratio`` times its rate in
    clean ones.
    """
    labelled = labels.where("toxic is not null and doc_id is not null").where(fold(F.col("doc_id")) > RATES_FOLD)
    part = min(1.0, sample_rows / max(1, labelled.count()))
    chosen = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(part * 1_000_000)).select("doc_id", "toxic")
    # The sample's size is bounded above, so it may be broadcast.
    texts = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")

    def pairs(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found: dict[bool, set] = {False: set(), True: set()}
            for toxic, doc_id, text in zip(frame["toxic"] > 0, frame["doc_id"], frame["text"]):
                words = _WORDS((text or "").lower())
                found[toxic].update(zip(words, words[1:] + [""]), [("", str(doc_id))])
            for toxic, met in found.items():
                yield pd.DataFrame(list(met), columns=["word", "next"]).assign(toxic=int(toxic), clean=int(not toxic))

    met = texts.mapInPandas(pairs, "word string, next string, toxic int, clean int")
    counts = (met.groupBy("word", "next").agg(F.max("toxic").alias("toxic"), F.max("clean").alias("clean"))
              .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))
    counts = materialize(counts.where((F.col("toxic") >= least) | (F.col("word") == "")), "toxic-words")
    total = counts.where("word = ''").first()
    if total is None:
        return []
    ratio = ((F.col("toxic") + 0.5) / (total.toxic + 1)) / ((F.col("clean") + 0.5) / (total.clean + 1))
    common = counts.where("word <> ''").where(F.col("toxic") >= least_share * total.toxic)
    sure = common.withColumn("ratio", ratio).where(F.col("ratio") >= least_ratio)
    return [r.word for r in sure.orderBy((F.col("toxic") * F.log("ratio")).desc(), "word").limit(most).collect()]


class Voters:
    """Which voter each word belongs to, and what the voters find in a text."""

    def __init__(self, learned: list[str]):
        self.voter = {word: i * LEARNED_VOTERS // max(1, len(learned)) for i, word in enumerate(learned)}
        self.listed = {word: LEARNED_VOTERS + i for i, words in enumerate(INSULTS.values()) for word in words}

    def counts(self, text: str | None) -> np.ndarray:
        """How often each voter finds something in a whole text; the last number is the text's words."""
        found = np.zeros(VOTERS + 1)
        lowered = (text or "").lower()
        words = _WORDS(lowered)
        found[-1] = len(words)
        for lexicon in (self.voter, self.listed):
            for word in filter(lexicon.__contains__, words):
                found[lexicon[word]] += 1
        found[VOTERS - len(PATTERNS):VOTERS] = [p.search(lowered) is not None for p in _PATTERNS]
        return found


class LabelModel:
    """How often each voter speaks on toxic and on clean texts, and which voters repeat each other.

    A text's label draws the votes.  Rates, shares and correlations within
    each label are found by expectation-maximisation over all texts; those
    with a known label keep it.  Voters that go along with each other beside
    the label count as one: the surest of them that speaks.
    """

    def __init__(self):
        self.spoken, self.silent, self.prior = np.full(VOTERS, 3.0), np.zeros(VOTERS), -2.0
        self.alike = np.arange(VOTERS)

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        evidence = np.full(len(votes), self.prior)
        for first in np.unique(self.alike):
            same = self.alike == first
            surest = np.where(votes[:, same] > 0, self.spoken[same], -np.inf).max(axis=1)
            evidence += np.where(np.isfinite(surest), surest, self.silent[same].mean())
        return _logistic(evidence)

    def fit(self, learned: DataFrame, steps: int = 5) -> LabelModel:
        """Learn from ``counts, toxic``; null labels are unknown."""
        def sums(rows: pd.DataFrame) -> np.ndarray:
            votes = (_counts(rows["counts"])[:, :-1] > 0).astype(float)
            known = rows["toxic"].to_numpy(float, na_value=np.nan)
            toxic = np.where(np.isnan(known), self.posterior(votes), known)
            votes = np.column_stack([votes, np.ones(len(votes))])
            return np.stack([(votes * share[:, None]).T @ votes for share in (1 - toxic, toxic)])

        for _ in range(steps):
            self._update(partition_sums(learned, sums, (2, VOTERS + 1, VOTERS + 1)))
        return self

    def _update(self, sums: np.ndarray) -> None:
        rows = sums[:, -1, -1] + 1
        rates = (sums[:, -1, :-1] + 0.5 / rows[::-1, None]) / rows[:, None]
        rates = np.clip(rates, 0.1 / rows.sum(), 1 - 0.1 / rows.sum())
        within = sum(s[:-1, :-1] - n * np.outer(r, r) for s, n, r in zip(sums, rows, rates)) / rows.sum()
        spread = np.sqrt(np.maximum(within.diagonal(), 1e-12))
        self.correlation = np.clip(within / np.outer(spread, spread), -1, 1)
        self.alike = star_labels(VOTERS, *np.nonzero(self.correlation > 0.5))
        self.spoken = np.log(rates[1] / rates[0])
        self.silent = np.log((1 - rates[1]) / (1 - rates[0]))
        self.prior = np.log(rows[1] / rows[0])


def _logistic(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def _inputs(counts: pd.Series) -> np.ndarray:
    """Votes, how many words got one, their share of the text, and a constant."""
    found = _counts(counts)
    insults = found[:, :VOTERS - len(PATTERNS)].sum(axis=1)
    return np.column_stack([found[:, :-1] > 0, np.log1p(insults), np.sqrt(insults / np.maximum(found[:, -1], 1)), np.ones(len(found))])


def _counts(counts: pd.Series) -> np.ndarray:
    return np.array(counts.tolist(), float).reshape(-1, VOTERS + 1)


def fit_classifier(learned: DataFrame, labels: LabelModel, steps: int = 6, ridge: float = 1.0) -> np.ndarray:
    """Weights of a logistic regression on the label model's posteriors, by Newton steps over sums."""
    size = VOTERS + 3
    weights = np.zeros(size)
    for _ in range(steps):
        def sums(rows: pd.DataFrame, weights: np.ndarray = weights) -> np.ndarray:
            x = _inputs(rows["counts"])
            guess, target = _logistic(x @ weights), labels.posterior(x[:, :VOTERS])
            return np.column_stack([(x * (guess * (1 - guess))[:, None]).T @ x, x.T @ (target - guess)])

        total = partition_sums(learned, sums, (size, size + 1))
        step = np.linalg.solve(total[:, :-1] + ridge * np.eye(size), total[:, -1] - ridge * weights)
        weights = weights + step
        if np.abs(step).max() < 1e-3:
            break
    return weights


def score_toxicity(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``doc_id, held_out, score, predicted`` per row of ``docs``.

    ``labels`` has ``doc_id, toxic``; its rows outside fold 0 give the learned
    voters their words and the label model its known texts.  That model and
    the classifier read all documents outside fold 0, unlabelled ones too, and
    work without any labels.  Scores depend on the whole text alone: repeated rows score alike,
    null and empty texts as texts in which no voter finds anything.
    """
    return _scores(docs, labels, threshold).drop("key")


def _scores(docs: DataFrame, labels: DataFrame, threshold: float) -> DataFrame:
    """The scores with ``key``, a hash of each row's id and text."""
    voters = Voters(learned_words(docs, labels))

    @F.pandas_udf("array<float>")
    def count(texts: pd.Series) -> pd.Series:
        return pd.Series([voters.counts(t) for t in texts], dtype=object)

    counted = materialize(docs.select("doc_id", F.xxhash64("doc_id", "text").alias("key"), count("text").alias("counts"), fold(F.col("doc_id")).alias("fold")), "voters")
    known = labels.select("doc_id", "toxic").where("toxic is not null").where(fold(F.col("doc_id")) == RATES_FOLD)
    learned = materialize(counted.where("fold <> 0").join(known.dropDuplicates(["doc_id"]), "doc_id", "left").select("counts", "toxic"), "votes")
    model = LabelModel().fit(learned)
    weights = fit_classifier(learned, model)

    @F.pandas_udf("double")
    def score(counts: pd.Series) -> pd.Series:
        return pd.Series(_logistic(_inputs(counts) @ weights))

    scored = counted.select("doc_id", "key", (F.col("fold") == 0).alias("held_out"), score("counts").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``docs`` without the rows predicted toxic; each is judged by its own text, whether or not it has an id of its own."""
    toxic = _scores(docs.select("doc_id", "text"), labels, threshold).where("predicted = 1").select(F.col("key").alias("_toxic")).distinct()
    return docs.join(toxic, F.xxhash64(docs["doc_id"], docs["text"]) == toxic["_toxic"], "left_anti")
