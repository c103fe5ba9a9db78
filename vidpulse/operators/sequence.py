"""Order-dependent computations that stay spread out when one key is huge.

A plain ``Window.partitionBy(stream_id)`` sends a whole stream to one task;
the busiest stream of a platform can hold a large share of all frames.
These helpers split each key's ordered rows into *blocks* -- a coarse
bucket of the ordering (an hour of receive time, a range of offsets or
sequence numbers) -- so window work runs per ``(key, block)``.  What a block
needs from the others travels as one extra row among its own: the opening
balance of a running sum, or the neighbour across the boundary.  Sliding
frames get a fixed halo of rows.  The rows are so shuffled once, and every
result equals the single-partition window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BLK = "_blk"
_EXTRA = "_extra"


def _names(cols: Sequence[str]) -> list[str]:
    return list(cols)


def running_sum(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], value: Column | str,
                block: Column, out: str, inclusive: bool = True) -> DataFrame:
    """Add ``out`` = running sum of ``value`` per ``keys`` in ``order``.

    ``block`` must not decrease along ``order`` within a key.  With
    ``inclusive=False`` a row's own value is left out.
    """
    return running_agg(df, keys, order, value, block, out, "sum", inclusive)


def running_agg(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], value: Column | str,
                block: Column, out: str, how: str = "sum", inclusive: bool = True) -> DataFrame:
    """Running ``sum`` or ``max`` of ``value`` per ``keys`` in ``order``, computed per block."""
    return _running(df, keys, order, {out: F.col(value) if isinstance(value, str) else value}, block, how, inclusive)


def running_sums(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], values: dict[str, Column],
                 block: Column) -> DataFrame:
    """Add a running sum per ``keys`` in ``order`` for each of ``values``, all from one window."""
    return _running(df, keys, order, values, block, "sum", True)


def _running(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], values: dict[str, Column],
             block: Column, how: str, inclusive: bool) -> DataFrame:
    """Running aggregates; each block starts with a row that holds the aggregates of all earlier blocks."""
    keys = _names(keys)
    agg = F.sum if how == "sum" else F.max
    base = df.withColumns({_BLK: block} | {f"_v_{n}": v for n, v in values.items()})
    totals = base.groupBy(*keys, _BLK).agg(*(agg(f"_v_{n}").alias(f"_v_{n}") for n in values))
    earlier = Window.partitionBy(*keys).orderBy(_BLK).rowsBetween(Window.unboundedPreceding, -1)
    opening = totals.select(*keys, _BLK, *(agg(f"_v_{n}").over(earlier).alias(f"_v_{n}") for n in values))
    w = (Window.partitionBy(*keys, _BLK).orderBy(F.desc(_EXTRA), *order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow if inclusive else -1))
    running = {n: agg(f"_v_{n}").over(w) for n in values}
    if how == "sum":
        running = {n: F.coalesce(total, F.lit(0)) for n, total in running.items()}
    return (_with_extra(base, opening).withColumns(running).where(~F.col(_EXTRA))
            .drop(_EXTRA, _BLK, *(f"_v_{n}" for n in values)))


def _with_extra(rows: DataFrame, extra: DataFrame) -> DataFrame:
    """``rows`` and the ``extra`` rows of their blocks, which ``_extra`` marks."""
    return rows.withColumn(_EXTRA, F.lit(False)).unionByName(extra.withColumn(_EXTRA, F.lit(True)), allowMissingColumns=True)


def row_index(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], block: Column,
              out: str = "_idx") -> DataFrame:
    """Add ``out`` = 1-based position of each row within its key in ``order``."""
    return running_sum(df, keys, order, F.lit(1).cast("bigint"), block, out)


def with_neighbour(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], block: Column,
                   cols: Sequence[str], direction: str = "next", prefix: str | None = None) -> DataFrame:
    """Add the next (or previous) row's ``cols`` within each key.

    Columns are named ``next_<c>`` (or ``prev_<c>``); a row without a
    neighbour gets nulls and ``has_<direction>`` false.
    """
    keys = _names(keys)
    cols = _names(cols)
    prefix = prefix or f"{direction}_"
    shift, pick, place = (F.lead, F.min, F.asc) if direction == "next" else (F.lag, F.max, F.desc)
    base = df.withColumn(_BLK, block)
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    edge = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order_cols)], F.struct(*cols).alias("row"))
    ends = base.groupBy(*keys, _BLK).agg(pick(edge).alias("_edge"))
    beyond = ends.select(*keys, _BLK, shift("_edge").over(Window.partitionBy(*keys).orderBy(_BLK)).alias("_edge"))
    beyond = beyond.where(F.col("_edge").isNotNull()).select(
        *keys, _BLK, *[F.col("_edge")["row"][c].alias(c) for c in cols if c not in keys])
    w = Window.partitionBy(*keys, _BLK).orderBy(place(_EXTRA), *order)
    found = {f"{prefix}{c}": shift(c).over(w) for c in cols}
    found[f"has_{direction}"] = shift(F.lit(True)).over(w).isNotNull()
    return _with_extra(base, beyond).withColumns(found).where(~F.col(_EXTRA)).drop(_EXTRA, _BLK)


def rolling_rows(df: DataFrame, keys: Sequence[str], idx: str, rows: int, aggs: dict[str, Column],
                 block_rows: int = 100_000) -> DataFrame:
    """Aggregate over each row and the ``rows - 1`` rows before it in its key.

    ``idx`` is the 1-based row position from :func:`row_index`.  Rows are
    cut into blocks of ``block_rows`` positions; the last ``rows - 1`` rows
    of a block are also copied into the next one (one pass, via explode),
    so every frame is whole inside one block.
    """
    keys = _names(keys)
    halo = rows - 1
    blk = F.floor(F.col(idx) / F.lit(block_rows)).cast("bigint")
    in_tail = F.pmod(F.col(idx), F.lit(block_rows)) >= F.lit(block_rows - halo)
    both = _with_halo(df, blk, in_tail)
    w = Window.partitionBy(*keys, _BLK).orderBy(idx).rowsBetween(-halo, Window.currentRow)
    for name, agg in aggs.items():
        both = both.withColumn(name, agg.over(w))
    return both.filter(~F.col("_halo")).drop("_halo", _BLK)


def _with_halo(df: DataFrame, blk: Column, in_tail: Column) -> DataFrame:
    """Each row in its own block; rows near a block's end also as halo rows of the next block."""
    copies = F.when(in_tail, F.array(F.lit(False), F.lit(True))).otherwise(F.array(F.lit(False)))
    out = df.withColumn("_halo", F.explode(copies))
    return out.withColumn(_BLK, F.when(F.col("_halo"), blk + 1).otherwise(blk))


def trailing_range_count(df: DataFrame, keys: Sequence[str], t_us: str, span_us: int, out: str,
                         block_us: int = 3_600_000_000) -> DataFrame:
    """Count rows of the same key with ``t - span <= time < t``.

    Rows are blocked by ``block_us`` of time; rows from the last
    ``span_us`` of a block are also copied into the next block.
    """
    keys = _names(keys)
    tcol = F.col(t_us)
    blk = F.floor(tcol / F.lit(block_us)).cast("bigint")
    in_tail = F.pmod(tcol, F.lit(block_us)) >= F.lit(block_us - span_us)
    both = _with_halo(df, blk, in_tail)
    w = Window.partitionBy(*keys, _BLK).orderBy(tcol).rangeBetween(-span_us, -1)
    both = both.withColumn(out, F.count(F.lit(1)).over(w))
    return both.filter(~F.col("_halo")).drop("_halo", _BLK)
