"""Random strings told from ordinary names.  All credentials here are made up for the test."""

import ast
import pathlib
import random
import re
import string

import pytest

from tests.llm.helpers import PROSE
from vidpulse.llm import secret_scan
from vidpulse.llm.secret_scan import labelled_samples, train_random_strings


def corpus(spark, times):
    draw = random.Random(2)
    made = lambda n: "".join(draw.choices(string.ascii_letters + string.digits, k=n))
    rows = [(i, f"{PROSE} see read_user_file and parseConfigValue token={made(24)} then {made(32)} in getUserName/listener") for i in range(40)]
    return spark.createDataFrame(rows, "doc_id long, text string").crossJoin(spark.range(times).withColumnRenamed("id", "copy"))


def library_texts(odd):
    """Half of the modules of Python itself."""
    paths = sorted(pathlib.Path(ast.__file__).parent.glob("*.py"))[odd::2]
    return [path.read_text("utf-8", "replace") for path in paths]


def test_spans_do_not_change_with_the_size_of_the_corpus(spark):
    once, often = (secret_scan.scan_secrets(corpus(spark, n)).dropDuplicates(["doc_id"]).orderBy("doc_id").collect() for n in (1, 100))
    assert once == often
    assert all({"assign", "random"} <= {s.kind for s in r.spans} for r in once)


@pytest.mark.parametrize("times", [1, 10])
def test_precision_and_recall(spark, times):
    """Trained on half of a code base, copied or not, and asked about the long names of the other half."""
    rows = [(i, text) for i, text in enumerate(library_texts(0) * times)]
    model = train_random_strings(labelled_samples(spark.createDataFrame(rows, "doc_id long, text string")))
    draw = random.Random(3)
    secrets = ["".join(draw.choices(string.ascii_letters + string.digits, k=draw.choice([32, 40, 64]))) for _ in range(2000)]
    caught = sum(model(s) >= 40 for s in secrets) / len(secrets)
    names = sorted({n for text in library_texts(1) for n in re.findall(r"[A-Za-z0-9_]{20,}", text)})
    flagged = [n for n in names if model(n) >= 40]
    print(f"caught {caught:.4f} of {len(secrets)} random strings, flagged {len(flagged)} of {len(names)} names: {flagged[:20]}")
    assert caught > 0.95 and len(flagged) / len(names) < 0.02


def test_base_spans_equal_a_plain_scan(spark):
    draw = random.Random(4)
    pieces = ["password", "API_KEY", "apikey", '"', "'", " ", "  ", ":", "=", "AKIA", "AKIAABCDEFGH1234", "deadbeef" * 4, "0" * 31, "é", "x9.-/+", "Token: ", "abcdefgh"]
    texts = ["".join(draw.choices(pieces, k=draw.randrange(12))) for _ in range(400)]
    found = secret_scan.scan_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    rules = [("assign", r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 8),
             ("access", r"(AKIA[A-Z0-9]+)", 16), ("hex", r"([0-9a-f]+)", 32)]
    for row in found:
        want = {(kind, m.start(), m.end()) for kind, rule, least in rules for m in re.finditer(rule, texts[row.doc_id]) if len(m[1]) >= least}
        assert {(s.kind, s.start, s.end) for s in row.spans if s.kind != "random"} == want
