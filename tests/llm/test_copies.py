import random

import numpy as np
import pytest
import xxhash

from tests.llm.helpers import PROSE, documents, odd_rows
from vidpulse.llm import graph, line_templates, simhash, vector_dups


def reachable(nodes, linked):
    """Smallest node reachable from each, by brute force."""
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


def test_components_of_chains_stars_and_repeated_links(spark):
    draw = random.Random(5)
    links = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 160)] + [(draw.randrange(200, 400), draw.randrange(200, 400)) for _ in range(120)] + [(7, 7), (0, 1)]
    found = graph.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    expected = reachable({n for link in links for n in link}, links)
    assert {r.node: r.component for r in found} == {n: c for n, c in expected.items() if any(n in x and x[0] != x[1] for x in links)}
    assert len(found) == len({r.node for r in found})
    assert graph.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def plain_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(max(1, len(words) - 2))] if words else []
    bits = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))
    return bits - (1 << 64) if bits >> 63 else bits


def test_fingerprints():
    for text in (None, "", "one", "Two Words", PROSE, PROSE * 3, "ÄB cd ef GH"):
        assert simhash.fingerprint_text(text) == plain_fingerprint(text)


def test_tiles_find_every_link(spark):
    draw = random.Random(2)
    prints = {draw.getrandbits(64) for _ in range(300)} | {0, (1 << 64) - 1, 7}
    for base in list(prints)[:150]:
        for bits in (1, 3, 4):
            prints.add(base ^ sum(1 << b for b in draw.sample(range(64), bits)))
    signed = [p - (1 << 64) if p >> 63 else p for p in sorted(prints)]
    table = spark.createDataFrame([(p,) for p in signed], "fp long")
    linked = [(a, b) for i, a in enumerate(signed) for b in signed[i + 1:] if ((a ^ b) & (1 << 64) - 1).bit_count() <= 3]
    expected = {n: c for n, c in reachable(signed, linked).items() if any(n in x for x in linked)}
    for tile_rows in (2048, 5):
        found = graph.connected_components(simhash.fingerprint_links(table, 3, tile_rows)).collect()
        assert {r.node: r.component for r in found} == expected


def test_one_document_of_each_group_stays(spark):
    docs = documents(spark, odd_rows())
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    # 1 and 5 are copies; 2, 3 and 4 have no words.
    assert sorted((r.doc_id for r in kept.select("doc_id").collect()), key=str) == [1, 2, 7, 8, 9, None]
    assert simhash.drop_near_duplicates(docs.limit(0)).count() == 0


def test_different_texts_without_an_id_of_their_own_stay(spark):
    words = PROSE.split()
    texts = [" ".join(words[i::3]) for i in range(3)]
    docs = documents(spark, [(None, texts[0], "a"), (None, texts[1], "a"), (None, texts[1], "a"), (4, texts[2], "a"), (4, PROSE, "a"), (None, PROSE, "a")])
    kept = [(r.doc_id, r.text) for r in simhash.drop_near_duplicates(docs).collect()]
    assert sorted(kept, key=str) == sorted([(None, texts[0]), (None, texts[1]), (4, texts[2]), (4, PROSE)], key=str)


def test_templates_generalise_fields():
    first = set(line_templates.line_templates("user 17 logged in at 12:30"))
    assert first == set(line_templates.line_templates("user 99 logged in at 08:01"))
    assert not first & set(line_templates.line_templates("user 17 logged out at 12:30"))
    words = PROSE.split()
    other = words[:10] + ["alice", "bob"] + words[12:]
    assert set(line_templates.line_templates(PROSE)) & set(line_templates.line_templates(" ".join(other)))
    far = ["alice" if i % 5 == 4 else w for i, w in enumerate(words)]
    assert not set(line_templates.line_templates(PROSE)) & set(line_templates.line_templates(" ".join(far)))
    assert line_templates.line_templates(" \t") == []


def test_recurring_lines_stay_in_one_document(spark):
    notice = "All rights reserved 2021."
    docs = documents(spark, [(1, f"first of its kind\n{notice}", "a"), (2, f"{notice}\nsecond thing here\n\nsecond thing here", "a"),
                             (3, "All rights reserved 2024.", "a"), (1 << 60, "plain", "a"), (None, f"{notice}\nonly here", "a"), *odd_rows()[1:4]])
    result = line_templates.drop_recurring_lines(docs)
    assert result.columns == docs.columns
    texts = [(r.doc_id, r.text) for r in result.collect()]
    assert sorted(texts, key=str) == sorted([
        (1, f"first of its kind\n{notice}"), (2, "second thing here\n\nsecond thing here"), (3, ""), (1 << 60, "plain"),
        (None, "only here"), (2, None), (3, ""), (4, " \n\t ")], key=str)
    assert line_templates.drop_recurring_lines(docs.limit(0)).count() == 0


def test_a_passage_is_found_in_lines_of_any_length(spark):
    words = PROSE.split()
    passage = f"{' '.join(words[:18]).capitalize()}. Yes! {' '.join(words[18:]).capitalize()}. {' '.join(words[5:25]).capitalize()}."
    own = {2: ("Nobody else has ever written this opening sentence here.", "It closes with eight words of its own."),
           3: ("A much longer way to begin a line, which no other document shares with it at all.", "And this one ends in another way, too.")}
    rows = [(1, f"Before it all began there was only this.\n{passage}", "a")] + [(i, f"{a} {passage} {b}\nlast line {i}x of it", "a") for i, (a, b) in own.items()]
    left = {r.doc_id: r.text for r in line_templates.drop_recurring_lines(documents(spark, rows)).collect()}
    assert left[1] == rows[0][1]
    assert left[2] == f"{' '.join(own[2])}\nlast line 2x of it" and left[3] == " ".join(own[3])


def test_pieces_of_a_line_give_the_line():
    for text in ("", " ", PROSE, "One. Two. Three.", f"{PROSE}. Yes. {PROSE}!  No", f"{PROSE}.\t{PROSE}. "):
        assert "".join(line_templates.sentences(text)) == text


def test_rows_of_numbers_are_compared_as_they_are(spark):
    rows = [(1, "42\n3 4 5\nBerlin 12 13 14", "a"), (2, "17\n3 4 5\nBerlin 12 13 15", "a")]
    left = {r.doc_id: r.text for r in line_templates.drop_recurring_lines(documents(spark, rows)).collect()}
    assert left == {1: rows[0][1], 2: "17\nBerlin 12 13 15"}


def test_recurring_lines_of_rows_without_an_id_of_their_own(spark):
    rows = [(1, "seen before\nfirst text"), (None, "seen before\nsecond text"), (None, "only in here\nthird text"), (None, "fourth text\nthird text"),
            (5, "seen before\nfifth text"), (5, "also only here\nsixth text")]
    left = line_templates.drop_recurring_lines(documents(spark, [(*row, "a") for row in rows])).collect()
    texts = [r.text for r in left]
    assert {"seen before\nfirst text", "second text", "fifth text", "also only here\nsixth text"} < set(texts)
    lines = [line for text in texts for line in text.split("\n")]
    assert sorted(lines) == sorted({line for _, text in rows for line in text.split("\n")})


def test_vectors_against_brute_force(spark):
    draw = np.random.default_rng(4)
    base = draw.normal(size=(400, 24))
    near = base[:150] + draw.normal(size=(150, 24)) * 0.2
    cluster = base[399] + draw.normal(size=(80, 24)) * 0.1
    x = np.vstack([base, near, base[:20], cluster]).astype(np.float32)
    unusable = [(10_001, None), (10_002, [0.0] * 24), (10_003, [float("nan")] * 24), (10_004, [1.0, None]), (10_005, [])]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + unusable
    found = {r.vec_id: r for r in vector_dups.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()}
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    close = unit @ unit.T >= 0.95
    np.fill_diagonal(close, False)
    links = np.array([found[i].n_links for i in range(len(x))])
    assert (links <= close.sum(axis=1)).all() and links.sum() >= 0.97 * close.sum()
    assert all(found[i].n_links == 0 and found[i].component_id == i and found[i].kept for i, _ in unusable)
    for i in range(20):
        assert found[550 + i].component_id == found[i].component_id == i


def test_links_in_a_cloud_of_a_third_of_all_vectors(spark):
    draw = np.random.default_rng(6)
    cloud = draw.normal(size=64) + draw.normal(size=(3000, 64)) * 0.2
    x = np.vstack([cloud, draw.normal(size=(6000, 64))]).astype(np.float32)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<float>")
    found = sum(r.n_links for r in vector_dups.near_duplicate_vectors(table).select("n_links").collect())
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    links = np.count_nonzero(unit @ unit.T >= 0.95) - len(x)
    assert links > 1_000_000 and found >= 0.97 * links


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_no_usable_vectors(spark, rows):
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    assert [tuple(r) for r in vector_dups.near_duplicate_vectors(table).collect()] == [(i, 0, i, True) for i, _ in rows]
