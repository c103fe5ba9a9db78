"""Aligning the tokens of two tokenizers, all documents of a batch in lockstep."""

from __future__ import annotations

import base64
import hashlib
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vidpulse.llm.batches import each_worker, rows_per_batch
from vidpulse.llm.bpe import byte_letters
from vidpulse.session import materialize

#: How byte-level vocabularies split a text before merging.
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Characters of text that become one row of linked pairs.
TEXT_AT_ONCE = 2_000_000
#: Tokens for one place in the state vector; longer documents take several.
LANE = 512


class Vocabularies:
    """Both tokenizers: encoders, and the bytes of every token."""

    def __init__(self, description: str):
        files = json.loads(description)
        letters = byte_letters()
        model = json.loads(files["bytes"])
        special = {token["content"] for token in model.get("added_tokens", [])}
        ids = {bytes(letters[c] for c in piece): i for piece, i in model["model"]["vocab"].items() if piece not in special}
        merged = [model["model"]["vocab"]["".join(m.split(" ") if isinstance(m, str) else m)] for m in model["model"]["merges"]]
        if merged != sorted(merged):
            raise ValueError("token ids do not follow the order of merges")
        self.encode_a = tiktoken.Encoding("bytes", pat_str=WORDS, mergeable_ranks=ids, special_tokens={}).encode_ordinary
        pieces = sentencepiece.SentencePieceProcessor(model_proto=base64.b64decode(files["pieces"]))
        self.encode_b = pieces.encode
        self.bytes_a = {i: b for b, i in ids.items()}
        self.bytes_b = [bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in ((i, pieces.id_to_piece(i)) for i in range(len(pieces)))]
        self.sizes_a = np.zeros(max(self.bytes_a) + 1, np.int64)
        self.sizes_a[list(self.bytes_a)] = [*map(len, self.bytes_a.values())]
        self.sizes_b = np.array([*map(len, self.bytes_b)], np.int64)
        # Every id as text, before another token and as the last of its side of a group.
        self.labels = [f"{i}{end}".encode() for count, ends in ((len(self.sizes_a), ",|"), (len(self.sizes_b), ",;")) for i in range(count) for end in ends]

    def encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of both, for ``text`` after a space; none if either does not spell it exactly."""
        if text:
            spelt = f" {text}".encode()
            a, b = self.encode_a(f" {text}"), self.encode_b(text)
            if b"".join(map(self.bytes_a.__getitem__, a)) == spelt == b"".join(map(self.bytes_b.__getitem__, b)):
                return np.array(a, np.int64), np.array(b, np.int64)
        return np.zeros(0, np.int64), np.zeros(0, np.int64)


def lockstep(ends_a: np.ndarray, ends_b: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links ``a, b`` of all tokens that share bytes, and which links end in a cut, where both tokens end.

    Ends are offsets in the joined texts of a batch, and ``firsts`` are the
    first ``a`` tokens of its documents.  The state is a pair of pointers for
    each document.  Every step links what they point at and moves on the one
    whose token ends first, or both at a cut.  Finished documents leave the
    state.  Long documents are dealt into several places by ``a`` tokens.
    """
    a = np.union1d(firsts, np.arange(0, len(ends_a), LANE)).astype(np.int64)
    stop = np.append(a[1:], len(ends_a))
    starts = np.concatenate([[0], ends_a])[a]
    b = np.searchsorted(ends_b, starts, side="right")
    links_a, links_b, cuts = [], [], []
    while len(a):
        end_a, end_b = ends_a[a], ends_b[b]
        links_a.append(a)
        links_b.append(b)
        cuts.append(end_a == end_b)
        a, b = a + (end_a <= end_b), b + (end_b <= end_a)
        live = a < stop
        if not live.all():
            a, b, stop = a[live], b[live], stop[live]
    return tuple(map(np.concatenate, (links_a, links_b, cuts))) if cuts else (a, b, a == b)


def _groups(words: Vocabularies, a: np.ndarray, b: np.ndarray, cut_a: np.ndarray, cut_b: np.ndarray) -> np.ndarray:
    """Places in ``words.labels`` of all tokens, group by group, those of ``a`` first."""
    ends_a, ends_b = np.flatnonzero(cut_a) + 1, np.flatnonzero(cut_b) + 1
    group_a, group_b = np.cumsum(cut_a) - cut_a, np.cumsum(cut_b) - cut_b
    order = np.zeros(len(a) + len(b), np.int64)
    order[np.arange(len(a)) + np.concatenate([[0], ends_b])[group_a]] = 2 * a + cut_a
    order[np.arange(len(b)) + ends_a[group_b]] = 2 * (len(words.sizes_a) + b) + cut_b
    return order


def align(words: Vocabularies, texts: list[str | None]) -> dict:
    """The alignment of a batch: figures per document, and how often each document links each pair of ids."""
    encoded = [words.encode(text) for text in texts]
    a, b = (np.concatenate([e[side] for e in encoded]) for side in (0, 1))
    n_a, n_b = (np.array([len(e[side]) for e in encoded]) for side in (0, 1))
    del encoded
    first_a = np.cumsum(n_a) - n_a
    link_a, link_b, cut = lockstep(np.cumsum(words.sizes_a[a]), np.cumsum(words.sizes_b[b]), first_a[n_a > 0])
    cut_a, cut_b = np.zeros(len(a), bool), np.zeros(len(b), bool)
    cut_a[link_a[cut]] = cut_b[link_b[cut]] = True
    doc = np.repeat(np.arange(len(texts)), n_a)
    pairs, pair = np.unique(a[link_a] << 32 | b[link_b], return_inverse=True)
    held, times = np.unique(doc[link_a] * len(pairs) + pair, return_counts=True)
    per_doc = lambda of: np.bincount(of, minlength=len(texts))
    labels, ends = _groups(words, a, b, cut_a, cut_b), np.cumsum(n_a + n_b)
    texts_of = (b"".join(map(words.labels.__getitem__, labels[end - n:end].tolist()))[:-1] for n, end in zip(n_a + n_b, ends))
    return {"n_a": n_a, "n_b": n_b, "n_groups": per_doc(doc[cut_a]), "n_links": per_doc(doc[link_a]),
            "groups": texts_of, "entries": per_doc(held // max(len(pairs), 1)), "pairs": pairs,
            "links": np.bincount(pair, minlength=len(pairs)), "place": held % max(len(pairs), 1), "times": times}


FIGURES = ["n_a", "n_b", "n_groups", "n_links"]


def _batches_of_text(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list]]:
    ids, texts, size = [], [], 0
    for batch in batches:
        for key, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
            ids.append(key)
            texts.append(text.as_py())
            size += len(texts[-1] or "")
            if size >= TEXT_AT_ONCE:
                yield ids, texts
                ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


def _aligned_batches(docs: DataFrame, description: str) -> DataFrame:
    """A row per batch of documents: their figures, and the pairs of ids that they link."""
    files = docs.sparkSession.sparkContext.broadcast(description)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = (f"batch long, docs array<struct<doc_id: {id_type}, {', '.join(f'{c}: long' for c in FIGURES)}, groups_sha256: string, entries: long>>, "
              "pairs array<long>, links array<long>, place array<int>, times array<int>")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = each_worker(Vocabularies, files.value)
        for number, (ids, texts) in enumerate(_batches_of_text(batches)):
            found = align(words, texts)
            digests = [hashlib.sha256(g).hexdigest() if g else "" for g in found["groups"]]
            rows = pa.StructArray.from_arrays(
                [pa.array(ids, docs_type), *(pa.array(found[c], pa.int64()) for c in FIGURES), pa.array(digests, pa.string()), pa.array(found["entries"], pa.int64())],
                ["doc_id", *FIGURES, "groups_sha256", "entries"])
            whole = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
            yield pa.RecordBatch.from_arrays(
                [pa.array([TaskContext.get().partitionId() << 32 | number], pa.int64()), whole(rows),
                 *(whole(pa.array(found[c], pa.int64())) for c in ("pairs", "links")), *(whole(pa.array(found[c], pa.int32())) for c in ("place", "times"))],
                ["batch", "docs", "pairs", "links", "place", "times"])

    docs_type = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[id_type]
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def _pair_counts(batches: DataFrame) -> DataFrame:
    """``pair, total, best``: links of each pair of ids over all documents, and whether no pair with that second id has more."""
    counted = batches.select(F.explode(F.arrays_zip("pairs", "links")).alias("p")).groupBy(F.col("p.pairs").alias("pair")).agg(F.sum("p.links").alias("total"))
    counted = materialize(counted.withColumn("b", F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF))), "pair-counts")
    most = counted.groupBy("b").agg(F.max("total").alias("most"))  # a row for each token of a vocabulary, so it may be broadcast
    return counted.join(F.broadcast(most), "b").select("pair", "total", (F.col("total") == F.col("most")).alias("best"))


def _sums(batch: pa.Table, counts: pa.Table) -> pa.Table:
    """Per document of a batch, the links whose pair is the best for its second id, and the sum of the counts of all links."""
    docs, place, times = (batch[c].combine_chunks().flatten() for c in ("docs", "place", "times"))
    at = counts["place"].to_numpy()
    of_pair, is_best = np.zeros(len(at), np.int64), np.zeros(len(at), bool)
    of_pair[at], is_best[at] = counts["total"].to_numpy(), counts["best"].to_numpy()
    place, times = place.to_numpy(), times.to_numpy().astype(np.int64)
    ends = np.concatenate([[0], np.cumsum(docs.field("entries").to_numpy())])
    per_doc = lambda values: pa.array(np.diff(np.concatenate([[0], np.cumsum(values)])[ends]).astype(np.int64))
    columns = {c: docs.field(c) for c in ("doc_id", *FIGURES)}
    return pa.table(columns | {"n_best": per_doc(is_best[place] * times), "count_sum": per_doc(of_pair[place] * times),
                               "groups_sha256": docs.field("groups_sha256")})


def describe_tokenizers(folder: str | None = None) -> str:
    """Both vocabularies as one text; by default those in ``$TOKENIZER_DIR``."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as a, open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as b:
        return json.dumps({"bytes": a.read(), "pieces": base64.b64encode(b.read()).decode()})


def align_tokens(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """How the tokens of a byte-level (A) and a piece vocabulary (B) line up in every whole text.

    Returns ``doc_id``, the numbers of tokens ``n_a`` and ``n_b``, of groups
    between offsets where both end, and of links, which join tokens that
    share bytes; ``n_best`` links whose pair of ids no other pair with that B
    id exceeds in links over all documents; ``count_sum``, the links of each
    link's pair, summed; and the digest of the groups, whose text would be
    longer than the corpus.  Null and empty texts, and those that a
    vocabulary cannot spell exactly, have zeros and an empty digest.  Repeated
    rows each count and get their row; an empty table gives no rows; other
    columns are not read.

    Texts are encoded once.  Each batch keeps the pairs that it links, and
    gets back their counts over all documents by a join on the pair.
    """
    with rows_per_batch(docs.sparkSession, 256):
        batches = materialize(_aligned_batches(docs, describe_tokenizers(folder)), "aligned", group_rows=1)
    listed = batches.select("batch", F.posexplode("pairs").alias("place", "pair"))
    counts = listed.join(_pair_counts(batches), "pair").select(F.col("batch").alias("of"), "place", "total", "best")
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {', '.join(f'{c} long' for c in [*FIGURES, 'n_best', 'count_sum'])}, groups_sha256 string"
    both = batches.select("batch", "docs", "place", "times").groupBy("batch").cogroup(counts.groupBy("of"))
    return materialize(both.applyInArrow(_sums, schema), "alignment")
