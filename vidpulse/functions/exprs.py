"""Column expressions shared by the operators.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation and behave the same in batch and streaming plans.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as the platform's Python services strip it: Unicode white
# space plus the four information separators U+001C to U+001F.
_WS = r"[\s\x1c-\x1f]"
_STRIP = rf"(?U)^{_WS}+|{_WS}+$"

MICROS = 1_000_000


def col(c: Column | str) -> Column:
    """A column from a name or a column."""
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove white space from both ends; ``trim`` only removes spaces."""
    return F.regexp_replace(col(c), _STRIP, "")


def round_half_up(c: Column | str, places: int) -> Column:
    """Round half up on doubles, the same way in every engine."""
    scale = float(10 ** places)
    return F.floor(col(c) * F.lit(scale) + F.lit(0.5)) / F.lit(scale)


def micros(c: Column | str) -> Column:
    """Timestamp to epoch microseconds."""
    return F.unix_micros(col(c))


def ts_from_micros(c: Column | str) -> Column:
    """Epoch microseconds to a timestamp."""
    return F.timestamp_micros(col(c))


def ts_from_epoch_seconds(c: Column | str) -> Column:
    """Epoch seconds (double) to a timestamp at the nearest microsecond.

    Out-of-range and non-finite values give null instead of failing.
    """
    return F.timestamp_micros(round_micros(col(c)))


def round_micros(c: Column) -> Column:
    """Epoch seconds to whole microseconds, null when not representable."""
    scaled = F.round(c * F.lit(1_000_000.0))
    ok = c.isNotNull() & ~F.isnan(c) & (F.abs(scaled) < F.lit(9.0e18))
    return F.when(ok, scaled.try_cast("bigint"))


def epoch_seconds(c: Column | str) -> Column:
    """Timestamp to fractional epoch seconds (double)."""
    return F.unix_micros(col(c)) / F.lit(1_000_000.0)


def ms_between(later: Column | str, earlier: Column | str) -> Column:
    """Milliseconds from ``earlier`` to ``later`` (double, may be negative)."""
    return (F.unix_micros(col(later)) - F.unix_micros(col(earlier))) / F.lit(1000.0)


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """Seconds from ``earlier`` to ``later`` (double, may be negative)."""
    return (F.unix_micros(col(later)) - F.unix_micros(col(earlier))) / F.lit(1_000_000.0)


def floor_div(x: Column, d: int) -> Column:
    """Exact integer floor division of a long column by a positive constant."""
    dl = F.lit(d).cast("bigint")
    return F.call_function("div", x - F.pmod(x, dl), dl)


def utc_hour(ts: Column | str) -> Column:
    """Start of the UTC hour that holds ``ts``, whatever the session's time zone."""
    return bucket_start(ts, 3_600_000_000)


def utc_day(ts: Column | str) -> Column:
    """The UTC date of ``ts``, whatever the session's time zone."""
    return F.date_from_unix_date(floor_div(F.unix_micros(col(ts)), 86_400_000_000).cast("int"))


def bucket_start(ts: Column | str, width_us: int) -> Column:
    """Start of the epoch-aligned bucket of ``width_us`` microseconds holding ``ts``."""
    us = F.unix_micros(col(ts))
    return F.timestamp_micros(us - F.pmod(us, F.lit(width_us).cast("bigint")))


def bucket_index(ts: Column | str, width_us: int) -> Column:
    """Index of the epoch-aligned bucket of ``width_us`` microseconds holding ``ts``."""
    us = F.unix_micros(col(ts))
    return floor_div(us, width_us)


def epoch_decimal_text(ts: Column | str) -> Column:
    """Epoch seconds as plain decimal text, shortest form (``1773014520.77``)."""
    dec = (F.unix_micros(col(ts)).cast("decimal(20,0)") / F.lit(1_000_000)).cast("decimal(20,6)")
    text = F.regexp_replace(dec.cast("string"), r"0+$", "")
    return F.regexp_replace(text, r"\.$", ".0")
