"""Document fingerprints from closed syncmers, in built-in functions only.

A syncmer is a run of ``RUN`` words whose least pair of neighbouring words,
by hash, is its first or its last.  That depends on the run alone, so texts
that share a passage choose the same anchors in it, wherever it stands.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RUN = 5
#: Places of a pair of words in a run.
PAIRS = RUN - 1
#: A word takes the white space after it along; scripts without spaces give words of one character.
WORD_ENDS = r"(?<=[\s\u3040-\u30FF\u3400-\u9FFF])"
PLACE_BITS = 24
LAST_PLACE = (1 << PLACE_BITS) - 1


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _chosen(pairs: Column) -> Callable[[Column, Column], Column]:
    def test(first: Column, i: Column) -> Column:
        inner = [F.get(pairs, i + step) for step in range(1, PAIRS - 1)]
        last = F.get(pairs, i + PAIRS - 1)
        below = lambda edge: reduce(Column.__and__, (edge <= pair for pair in inner))
        return last.isNotNull() & F.when(first <= last, below(first)).otherwise(below(last))

    return test


def _anchors(words: Column) -> Column:
    """Hash (upper 40 bits) and place (lower 24, the number of its first word) of each syncmer."""
    pack = lambda hashed, place: F.shiftleft(F.shiftright(hashed, PLACE_BITS), PLACE_BITS) + F.least(place, F.lit(LAST_PLACE))

    def of_pairs(pairs: Column) -> Column:
        marked = F.transform(pairs, lambda first, i: F.when(
            _chosen(pairs)(first, i), pack(F.xxhash64(first, F.get(pairs, i + 2), F.get(pairs, i + PAIRS - 1)), i)))
        return F.filter(marked, lambda anchor: anchor.isNotNull())

    pairs = F.transform(words, lambda word, i: F.when(F.get(words, i + 1).isNotNull(), F.xxhash64(word, F.get(words, i + 1))))
    return _with(pairs, of_pairs)


def anchor_hash(anchor: Column) -> Column:
    return F.shiftright(anchor, PLACE_BITS)


def anchor_place(anchor: Column) -> Column:
    return anchor.bitwiseAND(F.lit(LAST_PLACE))


def fingerprint(text: Column, size: int = 128) -> Column:
    """The ``size`` syncmers of least hash in a whole text, each where it first stands: an array of longs, in order.

    A text of fewer words, or none, has one entry that stands for the whole
    text.  Null counts as empty, and all empty texts are equal.
    """
    text = F.coalesce(text, F.lit(""))
    found = F.sort_array(_with(F.split(text, F.lit(WORD_ENDS)), _anchors))
    first = lambda anchors: F.filter(anchors, lambda a, i: (i == 0) | (anchor_hash(a.bitwiseXOR(F.get(anchors, i - 1))) != 0))
    whole = F.array(F.shiftleft(F.shiftright(F.xxhash64(text), PLACE_BITS), PLACE_BITS))
    return _with(_with(found, first), lambda a: F.when(F.size(a) > 0, F.slice(a, 1, size)).otherwise(whole))


def likeness(a: Column, b: Column, size: int = 128) -> Column:
    """About the share of their text that two fingerprints' texts have in common, 0 to 1.

    Of the ``size`` least anchors of both texts together, those in both give
    the share of the joint text; twice that over one plus that is the share
    of a text.  Equal texts give 1.
    """
    a, b = (F.transform(side, anchor_hash) for side in (a, b))

    def share(sides: Column) -> Column:
        least = F.slice(F.sort_array(F.array_union(sides[0], sides[1])), 1, size)
        common = F.size(F.array_intersect(F.array_intersect(sides[0], sides[1]), least))
        return 2.0 * common / (F.size(least) + common)

    return _with(F.array(a, b), share)


def shared_places(a: Column, b: Column) -> Column:
    """Where two texts line up: ``place`` and ``other`` of each anchor in both fingerprints, by place in the first."""
    def look_up(places: Column) -> Column:
        pairs = F.transform(a, lambda x: F.struct(anchor_place(x).alias("place"), F.try_element_at(places, anchor_hash(x)).alias("other")))
        return F.sort_array(F.filter(pairs, lambda pair: pair["other"].isNotNull()))

    return _with(F.map_from_arrays(F.transform(b, anchor_hash), F.transform(b, anchor_place)), look_up)


def as_text(anchors: Column) -> Column:
    """A fingerprint as text: 16 hexadecimal digits for each anchor."""
    return F.lower(F.array_join(F.transform(anchors, lambda a: F.lpad(F.hex(a), 16, "0")), ""))


def fingerprints(docs: DataFrame, size: int = 128) -> DataFrame:
    """``doc_id, fingerprint`` for every row, from its whole text.

    Each row is worked on where it lies: nothing is shuffled, and no group
    can be large.  Repeated rows each get their row, also without an id; an
    empty table gives no rows; other columns may have any name.
    """
    return docs.select("doc_id", fingerprint(F.col("text"), size).alias("fingerprint"))
