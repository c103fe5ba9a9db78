"""Line dedup: lines and their sentences are parsed into templates, and a template stays in one document only."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vidpulse.session import materialize

DEPTH = 3
REGIONS = 5
REGION_TOKENS = 2
SENTENCE_TOKENS = 8
FIELD = "<*>"

_DIGIT = re.compile(r"\d").search
_SENTENCE_END = re.compile(r"[.!?]\s+").finditer


def _tokens(text: str) -> tuple[list[str], bool]:
    """Tokens with fields marked, and whether they make a template.

    Tokens with digits (numbers, dates, ids, addresses) are fields.  Where they are more than half, as in a
    table of numbers, they are what the line says: it keeps its own tokens.
    """
    tokens = text.split()
    if not _DIGIT(text):
        return tokens, True
    marked = [FIELD if _DIGIT(token) else token for token in tokens]
    return (marked, True) if 2 * marked.count(FIELD) <= len(marked) else (tokens, False)


def _hash(template: str) -> int:
    return xxhash.xxh64_intdigest(template.encode("utf-8", "replace")) - (1 << 63)


def line_templates(line: str) -> list[int]:
    """The templates a line belongs to, as hashes; none for a blank line.

    The tree has a fixed depth: the number of tokens, then the first three.
    Below that path a template is the rest of the line.  Lines of ten or more
    tokens have one for each fifth of the line, which it leaves open: lines
    that are equal, or differ within one such region, share it.
    """
    tokens, open_to_fields = _tokens(line)
    if not tokens:
        return []
    path = f"{len(tokens)}\n{' '.join(tokens[:DEPTH])}\n"
    if len(tokens) < REGIONS * REGION_TOKENS or not open_to_fields:
        return [_hash(path + " ".join(tokens[DEPTH:]))]
    bounds = [len(tokens) * i // REGIONS for i in range(REGIONS + 1)]
    return [_hash(f"{path}{i}\n{' '.join(tokens[DEPTH:max(start, DEPTH)])}\n{' '.join(tokens[end:])}")
            for i, (start, end) in enumerate(zip(bounds, bounds[1:])) if end > DEPTH]


def sentences(line: str) -> list[str]:
    """``line`` in pieces, each up to the end of a sentence of eight or more tokens; shorter sentences go with the next.

    What is left after the last such end goes with the piece before it.  A
    passage so has the same pieces in whatever line it stands.
    """
    bounds, start = [0], 0
    for found in _SENTENCE_END(line):
        if len(line[start:found.end()].split()) >= SENTENCE_TOKENS:
            bounds.append(found.end())
        start = found.end()
    if len(bounds) > 1 and len(line[bounds[-1]:].split()) < SENTENCE_TOKENS:
        bounds.pop()
    return [line[i:j] for i, j in zip(bounds, [*bounds[1:], len(line)])]


def _places(text: str) -> Iterator[tuple[int, str, list[tuple[int, str]]]]:
    """Each line's number and text, and its sentences, numbered through the text from -1 down, if it has several."""
    last = 0
    for at, line in enumerate(text.split("\n")):
        parts = sentences(line)
        if len(parts) == 1:
            yield at, line, []
        else:
            yield at, line, [(last - i, part) for i, part in enumerate(parts, 1)]
            last -= len(parts)


def _text_templates(text: str) -> Iterator[tuple[int, int]]:
    """``place, template`` of all lines, and of the sentences of lines that have several."""
    for at, line, parts in _places(text):
        yield from ((at, template) for template in line_templates(line))
        for place, part in parts:
            yield place, _hash("\n" + " ".join(_tokens(part)[0]))


def _template_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, versions, places, templates = [], [], [], []
        for doc_id, version, text in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "version", "text"))):
            before = len(places)
            for place, template in _text_templates(text or ""):
                places.append(place)
                templates.append(template)
            ids += [doc_id] * (len(places) - before)
            versions += [version] * (len(places) - before)
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(versions, pa.int64()), pa.array(places, pa.int32()), pa.array(templates, pa.int64())],
                                         ["doc_id", "version", "line", "template"])


def _version(docs: DataFrame) -> Column:
    """Tells texts with the same id apart; the few with one id need only a short hash, those without any a long one."""
    return F.when(docs["doc_id"].isNull(), F.xxhash64(docs["text"])).otherwise(F.hash(docs["text"]).cast("long"))


def recurring_lines(docs: DataFrame) -> DataFrame:
    """``doc_id, version, lines``: the places of lines and sentences whose template an earlier document has."""
    ids = docs.select(F.col("doc_id").cast("long"), _version(docs).alias("version"), "text")
    found = materialize(ids.mapInArrow(_template_rows, "doc_id long, version long, line int, template long"), "line-templates")
    without_id = F.when(F.col("doc_id").isNull(), F.col("version"))
    first = found.groupBy("template").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"),
                                          F.min(without_id).alias("first_version"), F.max(without_id).alias("last_version"))
    repeated = first.where("first_id < last_id or first_version < last_version or first_id is not null and first_version is not null")
    later = "doc_id > first_id or doc_id is null and (first_id is not null or version > first_version)"
    return (found.join(repeated.select("template", "first_id", "first_version"), "template").where(later)
            .groupBy("doc_id", "version").agg(F.collect_set("line").alias("lines")))


def _without(text: str | None, dropped) -> str | None:
    if text is None or dropped is None:
        return text
    out, kept = set(dropped), []
    for at, line, parts in _places(text):
        if at in out:
            continue
        left = [part for place, part in parts if place not in out]
        if len(left) == len(parts):
            kept.append(line)
        elif left:
            kept.append("".join(left).rstrip())
    return "\n".join(kept)


def drop_recurring_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with each line template left in the document with the smallest id that has it.

    Of a line that is new as a whole, sentences that an earlier document has
    are left out, so that a passage is found in whatever line it stands.
    All rows and columns stay; only ``text`` changes, and is empty if every
    line was met elsewhere.  An empty table stays empty.  Within a document repeated lines stay.  Rows that
    repeat an id are one document, each with lines of its own.  Rows without
    an id count after all others, each different text as a document.  Null
    and empty texts stay as they are.
    """
    @F.pandas_udf("string")
    def kept(texts: pd.Series, dropped: pd.Series) -> pd.Series:
        return pd.Series([_without(*row) for row in zip(texts, dropped)], dtype=object)

    dropped = recurring_lines(docs).toDF("_id", "_version", "_lines")
    same = docs["doc_id"].cast("long").eqNullSafe(dropped["_id"]) & (_version(docs) == dropped["_version"])
    joined = docs.join(dropped, same, "left")
    return joined.select(*(kept(docs["text"], dropped["_lines"]).alias(c) if c == "text" else docs[c] for c in docs.columns))
