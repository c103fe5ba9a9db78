import hashlib
import os
import random
from collections import Counter
from urllib.parse import unquote

import pyarrow.parquet as pq
import pytest
import sentencepiece
from tokenizers import Tokenizer

from tests.llm.helpers import PROSE, documents, odd_rows
from vidpulse import session
from vidpulse.llm import token_alignment
from vidpulse.llm.bpe import byte_letters

PIECES = ["a", "aa", "the", "ing", " ", "  ", "\n", "\t", "é", "日本", "😀", "1", "23", "'s", "!", "...", "\x1c", "\x85", "　", "<|endoftext|>", "<s>", "²", "====", "\x00", "▁"]


def tokens_of(texts):
    """Ids and bytes of each token, from the libraries themselves."""
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    letters = byte_letters()
    for text in texts:
        if not text:
            yield [], []
            continue
        left = [(i, bytes(letters[c] for c in a.id_to_token(i))) for i in a.encode(f" {text}", add_special_tokens=False).ids]
        right = [(i, bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()) for i in b.encode(text) for p in [b.id_to_piece(i)]]
        same = b"".join(t for _, t in left) == f" {text}".encode() == b"".join(t for _, t in right)
        yield (left, right) if same else ([], [])


def spans(tokens):
    end, result = 0, []
    for i, label in tokens:
        result.append((i, end, end + len(label)))
        end += len(label)
    return result


def brute_force(rows):
    aligned = []
    for (key, _), (a, b) in zip(rows, tokens_of(t for _, t in rows)):
        a, b = spans(a), spans(b)
        links = [(i, j) for i, s, e in a for j, t, f in b if max(s, t) < min(e, f)]
        groups, start = [], 0
        for cut in sorted({e for *_, e in a} & {f for *_, f in b}):
            inside = lambda tokens: ",".join(str(i) for i, s, e in tokens if start <= s and e <= cut)
            groups.append(f"{inside(a)}|{inside(b)}")
            start = cut
        aligned.append((key, len(a), len(b), groups, links))
    counts = Counter(pair for *_, links in aligned for pair in links)
    most = Counter()
    for (_, j), n in counts.items():
        most[j] = max(most[j], n)
    for key, n_a, n_b, groups, links in aligned:
        yield (key, n_a, n_b, len(groups), len(links), sum(counts[p] == most[p[1]] for p in links), sum(counts[p] for p in links),
               hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "")


@pytest.mark.parametrize("lane, at_once", [(512, 8_000_000), (3, 500)])
def test_equals_brute_force(spark, monkeypatch, lane, at_once):
    monkeypatch.setattr(token_alignment, "LANE", lane)
    monkeypatch.setattr(token_alignment, "TEXT_AT_ONCE", at_once)
    draw = random.Random(11)
    rows = [(i, "".join(draw.choices(PIECES, k=draw.randrange(30)))) for i in range(150)]
    rows += [(200 + i, " ".join(draw.choices(PROSE.split(), k=draw.randrange(80)))) for i in range(60)] + [(300, None), (301, ""), (None, PROSE), (302, PROSE), (302, PROSE)]
    table = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    order = lambda r: (r[0] is None, r[0] or 0, r[1:])
    found = sorted(map(tuple, token_alignment.align_tokens(table).collect()), key=order)
    assert found == sorted(brute_force(rows), key=order)


def test_tasks_hold_one_batch_at_a_time(spark, monkeypatch):
    kept = {}

    def materialize(df, name, **options):
        kept[name] = session.materialize(df, name, **options)
        return kept[name]

    monkeypatch.setattr(token_alignment, "materialize", materialize)
    text = PROSE * (token_alignment.TEXT_AT_ONCE // len(PROSE) + 1)
    table = spark.createDataFrame([(1, text), (2, text)], "doc_id long, text string").coalesce(1)
    assert token_alignment.align_tokens(table).count() == 2
    files = [pq.ParquetFile(name.removeprefix("file:")).metadata for name in map(unquote, kept["aligned"].inputFiles())]
    groups = [file.row_group(i).num_rows for file in files for i in range(file.num_row_groups)]
    assert len(groups) > 1 and set(groups) == {1}


def test_odd_rows(spark):
    found = token_alignment.align_tokens(documents(spark, odd_rows())).collect()
    assert len(found) == len(odd_rows())
    by_id = {r.doc_id: r for r in found}
    assert by_id[2].n_a == by_id[3].n_links == 0 and by_id[2].groups_sha256 == ""
    assert by_id[7].n_links > 60_000 and by_id[8].n_a > 1000
    assert token_alignment.align_tokens(documents(spark, [])).count() == 0
