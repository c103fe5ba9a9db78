import random
import re

import pytest
from pyspark.sql import functions as F

from tests.llm.helpers import PROSE, documents, odd_rows
from vidpulse.llm import syncmers


def word_hashes(spark, pairs):
    """Spark's own hash of each pair of words, so that the model below chooses by the same order."""
    table = spark.createDataFrame(sorted(pairs), "a string, b string")
    return {(r.a, r.b): r.h for r in table.select("a", "b", F.xxhash64("a", "b").alias("h")).collect()}


def chosen_places(words, hashes):
    pairs = [hashes[p] for p in zip(words, words[1:])]
    return {i for i in range(len(words) - syncmers.RUN + 1)
            if min(pairs[i:i + syncmers.PAIRS]) in (pairs[i], pairs[i + syncmers.PAIRS - 1])}


def test_anchors_are_the_closed_syncmers(spark):
    draw = random.Random(5)
    texts = [" ".join(draw.choices(PROSE.split(), k=draw.randrange(0, 90))) for _ in range(60)] + ["日本語の文章です。" * 3, "a\n\nb  c d e f g"]
    split = [re.split(syncmers.WORD_ENDS, t) for t in texts]
    hashes = word_hashes(spark, {p for words in split for p in zip(words, words[1:])})
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.fingerprint for r in syncmers.fingerprints(rows, size=10_000).collect()}
    for i, words in enumerate(split):
        runs = {}
        for place in sorted(chosen_places(words, hashes)):
            runs.setdefault(tuple(words[place:place + syncmers.RUN]), place)
        places = sorted(runs.values()) or [0]
        assert sorted(a & syncmers.LAST_PLACE for a in found[i]) == places


def test_likeness_follows_the_shared_text(spark):
    draw = random.Random(6)
    words = [f"w{i}" for i in range(5000)]
    a, b = (" ".join(draw.choices(words, k=4000)) for _ in range(2))
    half = len(a) // 2
    mixed = "one more sentence comes first " + a[:half] + b[half:]
    print_of = lambda name: syncmers.fingerprint(F.col(name))
    row = spark.createDataFrame([(a, b, mixed)], "a string, b string, m string").select(
        syncmers.likeness(print_of("a"), print_of("m")).alias("half"), syncmers.likeness(print_of("a"), print_of("b")).alias("none"),
        syncmers.likeness(print_of("a"), print_of("a")).alias("same"),
        syncmers.shared_places(print_of("a"), print_of("m")).alias("places")).first()
    assert row.half == pytest.approx(0.5, abs=0.12)
    assert row.none == 0 and row.same == 1
    assert row.places and {p.other - p.place for p in row.places} == {5}


def test_odd_rows(spark):
    found = syncmers.fingerprints(documents(spark, odd_rows())).collect()
    assert len(found) == len(odd_rows())
    by_id = {r.doc_id: r.fingerprint for r in found}
    assert by_id[2] == by_id[3] and by_id[1] == by_id[5] != by_id[7]
    assert all(1 <= len(r.fingerprint) <= 128 for r in found)
    assert syncmers.fingerprints(documents(spark, [])).count() == 0
