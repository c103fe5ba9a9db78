import math
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer as Reference

from tests.llm.helpers import PROSE, documents, odd_rows
from vidpulse.llm import bpe, search

PIECES = ["a", "aa", "the", "ing", " ", "  ", "\n", "\t", "é", "日本", "😀", "1", "23", "'s", "'ll", "!", "...", "\x1c", "\x85", "　",
          "<|endoftext|>", "²", "́", "====", "\x00"]


@pytest.fixture(scope="module")
def reference():
    return Reference.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_ids_equal_the_library(reference):
    draw = random.Random(1)
    texts = ["".join(draw.choice(PIECES) for _ in range(draw.randrange(40))) for _ in range(1500)]
    texts += ["".join(chr(draw.choice([draw.randrange(32, 0xD800), draw.randrange(0xE000, 0x1FFFF)])) for _ in range(20)) for _ in range(500)]
    texts += ["a" * 30_000, "ab" * 20_000, " " * 20_000 + "x", "the" * 10_000]
    tokens = bpe.Tokenizer(bpe.read_tokenizer())
    for text, expected in zip(texts, reference.encode_batch(texts, add_special_tokens=False)):
        ids = tokens.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == expected.ids
        assert tokens.decode(ids) == text
    broken = np.array([expected.ids[0], 160, 161], "<u4")
    assert tokens.decode(broken.tobytes()) == reference.decode(broken.tolist(), skip_special_tokens=False)


def test_documents_round_trip(spark):
    docs = documents(spark, odd_rows())
    found = bpe.encode_and_decode(docs)
    assert Counter((r.doc_id, r.decoded) for r in found.collect()) == Counter((i, t or "") for i, t, _ in odd_rows())
    assert bpe.encode_and_decode(docs.limit(0)).count() == 0


def brute_force(docs, k):
    words = {i: Counter(search.words_of(t)) for i, t in docs.items()}
    df = Counter(w for c in words.values() for w in c)
    average = sum(sum(c.values()) for c in words.values()) / len(words)
    idf = lambda w: math.log(1 + (len(docs) - df[w] + 0.5) / (df[w] + 0.5))
    for query, own in words.items():
        asked = [w for w in own if df[w] > 1]
        scores = defaultdict(float)
        for i, c in words.items():
            for w in asked:
                if c[w]:
                    scores[i] += idf(w) * c[w] * 2.2 / (c[w] + 1.2 * (0.25 + 0.75 * sum(c.values()) / average))
        yield query, sorted(scores.values(), reverse=True)[:k]


@pytest.mark.parametrize("shard_rows", [search.SHARD_ROWS, 20])
def test_search_is_exact(spark, monkeypatch, shard_rows):
    monkeypatch.setattr(search, "SHARD_ROWS", shard_rows)
    draw = random.Random(8)
    vocabulary = PROSE.split() + [f"w{i}" for i in range(150)]
    docs = {i: " ".join(draw.choices(vocabulary, k=draw.randrange(1, 60))) for i in range(700)}
    docs |= {1000 + i: docs[3] for i in range(100)} | {2000: None, 2001: "", 2002: "alone"}
    table = spark.createDataFrame([*docs.items(), (None, PROSE)], "doc_id long, text string")
    docs[-1] = ""  # a document without an id is not searched, so it does not count
    del docs[-1]
    found = defaultdict(list)
    for row in search.similar_documents(table, table, k=5).orderBy("query_id", "rank").collect():
        found[row.query_id].append(row)
    for query, scores in brute_force(docs, 5):
        assert [r.score for r in found[query]] == pytest.approx(scores)
        assert [r.rank for r in found[query]] == list(range(1, len(scores) + 1))
    assert search.similar_documents(table.limit(0), table.limit(0)).count() == 0


def test_near_copies_whose_rarest_words_differ(spark):
    shared = [f"shared{i}" for i in range(200)]
    rare = [f"rare{i}" for i in range(20)]
    rows = [(1, " ".join(shared + rare[:10] * 3)), (2, " ".join(shared + rare[10:] * 3)), (3, " ".join(rare[:10])), (4, " ".join(rare[10:]))]
    rows += [(10 + i, " ".join(shared[i::20])) for i in range(20)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = search.similar_documents(table, table.where("doc_id = 1"), k=2).orderBy("rank").collect()
    assert [r.doc_id for r in found] == [1, 2]


def test_equal_scores_prefer_lower_numbers():
    draw = np.random.default_rng(3)
    for _ in range(200):
        scores = draw.integers(0, 40, 300) / 7
        noisy = scores + draw.uniform(-1e-13, 1e-13, 300) * (scores > 0)
        for least in (0.0, float(np.round(scores.max() - 1, 9))):
            expected = sorted((-s, d) for d, s in enumerate(scores.round(9)) if s > 0 and s >= least)[:7]
            best, found = search.best_documents(noisy, 7, least)
            assert list(zip((-found).tolist(), best.tolist())) == expected


def test_queries_that_find_nothing(spark):
    table = spark.createDataFrame([(1, "one two"), (2, "three four"), (3, ""), (4, None)], "doc_id long, text string")
    assert search.similar_documents(table, table).count() == 0
    assert search.similar_documents(table, table.where("doc_id > 9")).count() == 0
