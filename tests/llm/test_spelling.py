import random
from collections import Counter

from vidpulse.llm import spelling


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    if len(a) < len(b):
        a, b = b, a
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1:] == b for i in range(len(a)))


def brute_force(counts):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    form = {w: b if b is not None and counts[b] >= 10 * counts[w] else None for w, b in best.items()}
    for word, n in counts.items():
        root = word
        while form[root] is not None:
            root = form[root]
        yield (word, form[word], root, n, len(near[word]), counts.get(form[word]))


def edited(draw, word, letters):
    at = draw.randrange(len(word))
    return draw.choice([word[:at] + word[at + 1:], word[:at] + draw.choice(letters) + word[at:], word[:at] + draw.choice(letters) + word[at + 1:]])


def test_equals_brute_force(spark):
    draw = random.Random(12)
    letters = "abé𝒳"
    words = []
    for _ in range(40):
        word, n = "".join(draw.choices(letters, k=draw.randrange(6, 12))), 2000
        while n > 1:
            words += [word] * n
            words += [v for v in {edited(draw, word, letters) for _ in range(4)} for _ in range(draw.randrange(1, n // 8 + 3))]
            word, n = edited(draw, word, letters), n // draw.choice([9, 10, 11, 20])
    words += ["aaaaaaa"] * 50 + ["aaaaaaaa"] * 3 + ["tie-left"] * 30 + ["tie-lefs"] * 30 + ["tie-lefz"] * 3
    counts = {w: n for w, n in Counter(words).items() if len(w) >= 7 and n >= 2}
    expected = sorted(brute_force(counts))
    assert any(r[2] not in (r[0], r[1]) for r in expected), "no chain of forms in the test"
    table = spark.createDataFrame([(w, 1) for w in words] + [(None, 1), ("", 1)], "word string, n int")
    found = sorted(tuple(r[c] for c in ("word", "form", "root", "n", "n_near", "form_n")) for r in spelling.spelling_variants(table).collect())
    assert found == expected


def test_no_words(spark):
    empty = spark.createDataFrame([], "word string")
    assert spelling.spelling_variants(empty).count() == 0
