"""Groups of spelling variants: rare words that are one edit away from a far more frequent one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vidpulse.session import materialize


def word_counts(words: DataFrame, least_length: int = 7, least_count: int = 2) -> DataFrame:
    """``word, n`` for every ``word`` of at least ``least_length`` characters that occurs ``least_count`` times or more."""
    return words.where(F.length("word") >= least_length).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least_count)


def _marks(word: Column, longer: Column, shorter: Column) -> list[Column]:
    """What ``word`` shares with a word one edit away, if the two have ``longer`` and ``shorter`` characters: four hashes.

    Each is of one half of the longer word, where it then stands in ``word``,
    and of the first or last character of what is left, since one edit cannot
    change both.
    """
    half = F.floor(longer / 2).cast("int")
    at = half - (longer - F.length(word))
    letter = lambda place: F.substring(word, place, F.lit(1))
    halves = [(F.substring(word, F.lit(1), half), letter(half + 1), letter(F.lit(-1))),
              (F.substring(word, at + 1, half), letter(F.lit(1)), letter(at))]
    return [F.xxhash64(longer, shorter, F.lit(2 * i + j), gram, edge)
            for i, (gram, *edges) in enumerate(halves) for j, edge in enumerate(edges)]


def near_words(counts: DataFrame) -> DataFrame:
    """``word, n, near, near_n`` for all pairs of words that differ by one inserted, deleted or replaced character, both ways round.

    The longer word of a pair gives its two halves, the other its positional
    grams.  One edit leaves a half as it was and moves it by one character at
    most.  Where to depends on the two lengths alone, so only grams at those
    places are made.  What is joined is then verified.  Of two equally long
    words the later one gives the halves.  Words need four characters.
    """
    size = F.length("word")
    halves = F.array(*_marks(F.col("word"), size, size), *_marks(F.col("word"), size, size - 1))
    grams = F.array(*_marks(F.col("word"), size, size), *_marks(F.col("word"), size + 1, size))
    left = counts.select("word", "n", F.explode(halves).alias("mark"))
    right = counts.select(F.explode(grams).alias("mark"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    ordered = (F.length("word") > F.length("near")) | (F.col("word") > F.col("near"))
    # Both sides are many times the table that they are made from, so its size must not make one a broadcast.
    joined = left.join(right.hint("merge"), "mark").where(ordered & (F.levenshtein("word", "near", 1) == 1))
    pairs = joined.select("word", "n", "near", "near_n").distinct()
    other = F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    return pairs.select(F.explode(F.array(F.struct("word", "n", "near", "near_n"), other)).alias("pair")).select("pair.*")


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root``: where ``word -> form`` leads in the end.

    Each round doubles the steps taken.  Every form is several times as
    frequent as its word, so chains are short and never return.
    """
    steps = materialize(forms.toDF("word", "root"), "forms")
    while True:
        further = steps.toDF("root", "next")
        steps = materialize(steps.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "forms")
        if steps.where("moved").isEmpty():
            return steps.drop("moved")
        steps = steps.drop("moved")


def spelling_variants(words: DataFrame, least_length: int = 7, least_count: int = 2, times: int = 10) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every distinct long word of ``words``, a row per occurrence.

    ``form`` is the most frequent word one edit away, of equals the first in
    code-point order, if it is at least ``times`` as frequent; else null.
    ``root`` is where forms lead, the word itself without one.  ``n_near``
    counts the words one edit away.  Null and short words are left out; case
    counts; no words give no rows; other columns of ``words`` are not read.
    """
    counts = materialize(word_counts(words, least_length, least_count), "word-counts")
    best = F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near").alias("form")))
    nearest = near_words(counts).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    found = F.when(-F.col("best.order") >= times * F.col("n"), F.col("best"))
    chosen = materialize(counts.join(nearest, "word", "left").select(
        "word", found["form"].alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), (-found["order"]).alias("form_n")), "near-words")
    roots = _roots(chosen.where("form is not null").select("word", "form"))
    return chosen.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
