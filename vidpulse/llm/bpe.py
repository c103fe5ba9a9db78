"""Byte-level BPE as a token automaton: merges are compiled once, words are read by table."""

from __future__ import annotations

import json
import math
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from vidpulse.llm.batches import each_worker

#: How byte-level vocabularies split a text into words, contractions and white space.
WORDS = r"'(?:s|t|re|ve|m|ll|d)| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
TABLE_ROWS = 250_000
ROWS_AT_ONCE = 256


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in vocabulary files.

    Printable Latin-1 characters stand for themselves, all other bytes, in
    order, for the characters from U+0100 on.
    """
    printable = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    rest = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


class MergeAutomaton:
    """Accepts exactly the token sequences that the merges make.

    At first any byte may follow any byte.  Each merge ``u v -> w``, in
    order, cuts the arc from ``u`` to ``v`` and adds an arc ``w`` that is
    entered like ``u`` and left like ``v``.  A full table would have a cell
    per pair of tokens, so arcs are kept as what each merge changed, and the
    answer for a pair of tokens enters the transition table on first use.
    A word has one accepted path; its arcs are its tokens.
    """

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]]):
        letters = byte_letters()
        self.label = {i: bytes(letters[c] for c in piece) for piece, i in vocabulary.items()}
        self.cut: dict[tuple[int, int], int] = {}
        # Per token, what its first or last piece was, and the merge that ended it.
        self.heads = {i: ((i, math.inf),) for i in self.label}
        self.tails = dict(self.heads)
        self.arcs: dict[bytes, int | None] = {}
        for i, label in self.label.items():
            if len(label) == 1:
                self._add_arc(i)
        for rank, (left, right) in enumerate(merges):
            self._add_merge(rank, vocabulary[left], vocabulary[right], vocabulary[left + right])
        self.table: dict[tuple[int, int], bool] = {}

    def _add_arc(self, token: int) -> None:
        label = self.label[token]
        for end in range(1, len(label)):
            self.arcs.setdefault(label[:end], None)
        self.arcs[label] = token

    def _add_merge(self, rank: int, left: int, right: int, made: int) -> None:
        self.cut[left, right] = rank
        if self._cut_at(left, right) == rank:  # else an earlier merge parts them: no path to join
            self.heads[made] = (*self.heads[left][:-1], (left, rank), (made, math.inf))
            self.tails[made] = (*self.tails[right][:-1], (right, rank), (made, math.inf))
            self._add_arc(made)

    def _cut_at(self, left: int, right: int) -> float:
        """The merge that removes the arc from ``left`` to ``right``; infinity if none does."""
        tails, heads = iter(self.tails[left]), iter(self.heads[right])
        (tail, tail_ends), (head, head_starts) = next(tails), next(heads)
        while True:
            rank = self.cut.get((tail, head), math.inf)
            if rank < tail_ends and rank <= head_starts:
                return rank
            if tail_ends == head_starts == math.inf:
                return math.inf
            if tail_ends <= head_starts:
                tail, tail_ends = next(tails)
            else:
                head, head_starts = next(heads)

    def follows(self, left: int, right: int) -> bool:
        known = self.table.get((left, right))
        if known is None:
            if len(self.table) >= TABLE_ROWS:
                self.table.clear()
            known = self.table[left, right] = self._cut_at(left, right) == math.inf
        return known

    def _arcs_from(self, word: bytes, start: int) -> list[int]:
        found, end = [], start + 1
        while end <= len(word):
            token = self.arcs.get(word[start:end], -1)
            if token == -1:
                break
            if token is not None:
                found.append(token)
            end += 1
        return found

    def encode(self, word: bytes) -> list[int]:
        """The accepted path for ``word``, trying longer arcs first; a dead position is left once."""
        path: list[int] = []
        ends, options, dead = [0], [self._arcs_from(word, 0)], set()
        while ends[-1] < len(word):
            while options[-1]:
                token = options[-1].pop()
                end = ends[-1] + len(self.label[token])
                if end not in dead and (not path or self.follows(path[-1], token)):
                    path.append(token)
                    ends.append(end)
                    options.append(self._arcs_from(word, end))
                    break
            else:
                dead.add(ends.pop())
                options.pop()
                path.pop()
        return path


class Tokenizer(dict):
    """Texts to packed token ids and back; remembers the ids of the words it has met."""

    def __init__(self, description: str):
        parts = json.loads(description)
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in parts["model"]["merges"]]
        self.automaton = MergeAutomaton(parts["model"]["vocab"], merges)
        self.special = {t["content"]: t["id"] for t in parts.get("added_tokens", [])}
        self.label = self.automaton.label | {i: s.encode() for s, i in self.special.items()}
        names = sorted(map(regex.escape, self.special), key=len, reverse=True)
        self.split_special = regex.compile(f"({'|'.join(names)})").split if names else lambda text: [text]
        self.words = regex.compile(WORDS).findall

    def __missing__(self, word: str) -> bytes:
        if len(self) >= TABLE_ROWS:
            self.clear()
        packed = np.array(self.automaton.encode(word.encode("utf-8", "replace")), "<u4").tobytes()
        if len(word) < 64:
            self[word] = packed
        return packed

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        ids = self.__getitem__
        return b"".join(
            np.array([self.special[part]], "<u4").tobytes() if part in self.special
            else b"".join(map(ids, self.words(part)))
            for part in self.split_special(text))

    def decode(self, ids: bytes) -> str:
        """The labels of the arcs, joined; bytes that are not UTF-8 become U+FFFD."""
        return b"".join(map(self.label.__getitem__, np.frombuffer(ids, "<u4").tolist())).decode("utf-8", "replace")


def read_tokenizer(path: str | None = None) -> str:
    """The JSON description of a byte-level BPE tokenizer; by default the one in ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def encode_and_decode(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``doc_id, ids, decoded`` per row: packed token ids of the whole text, and their text.

    ``tokenizer`` is a path on the driver.  Its description, which no table
    makes larger, goes to each worker once.  Special tokens that stand in a
    text are encoded as such.  A null text is empty; an empty text has no
    ids.  Repeated rows give repeated rows.
    """
    described = docs.sparkSession.sparkContext.broadcast(read_tokenizer(tokenizer))

    def round_trip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = each_worker(Tokenizer, described.value)
        for batch in batches:
            for start in range(0, len(batch), ROWS_AT_ONCE):
                rows = batch.slice(start, ROWS_AT_ONCE)
                ids = [tokens.encode(text or "") for text in rows.column("text").to_pylist()]
                decoded = pa.array(map(tokens.decode, ids), pa.string())
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(ids, pa.binary()), decoded], ["doc_id", "ids", "decoded"])

    made = StructType([docs.schema["doc_id"], StructField("ids", BinaryType()), StructField("decoded", StringType())])
    return docs.select("doc_id", "text").mapInArrow(round_trip, made)
