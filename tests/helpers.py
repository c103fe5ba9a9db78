"""Comparison helpers for tests."""

from __future__ import annotations

import datetime as dt
import math

import pyarrow.parquet as pq

UTC = dt.timezone.utc


def load(tables_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def us(t: dt.datetime | None) -> int | None:
    if t is None:
        return None
    if t.tzinfo is None:
        t = t.replace(tzinfo=UTC)
    delta = t - dt.datetime(1970, 1, 1, tzinfo=UTC)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def ts(micros: int | None) -> dt.datetime | None:
    if micros is None:
        return None
    return dt.datetime(1970, 1, 1, tzinfo=UTC) + dt.timedelta(microseconds=micros)


def _norm(v):
    if isinstance(v, dt.datetime):
        return us(v)
    if isinstance(v, bytearray):
        return bytes(v)
    return v


def rows(df) -> list[dict]:
    return [{k: _norm(v) for k, v in r.asDict().items()} for r in df.collect()]


def _close(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    return a == b


def assert_same(actual: list[dict], expected: list[dict], key: list[str], tol: float = 1e-9,
                columns: list[str] | None = None) -> None:
    """Rows equal as keyed sets; floats within a relative tolerance."""
    expected = [{k: _norm(v) for k, v in e.items()} for e in expected]
    cols = columns or sorted(expected[0].keys() if expected else (actual[0].keys() if actual else []))
    amap = {tuple(r[k] for k in key): r for r in actual}
    emap = {tuple(r[k] for k in key): r for r in expected}
    assert len(amap) == len(actual), "repeated keys in result"
    missing = set(emap) - set(amap)
    extra = set(amap) - set(emap)
    assert not missing and not extra, f"missing {sorted(missing, key=str)[:5]} extra {sorted(extra, key=str)[:5]}"
    bad = []
    for k, e in emap.items():
        a = amap[k]
        for c in cols:
            if not _close(a[c], e[c], tol):
                bad.append((k, c, a[c], e[c]))
    assert not bad, f"{len(bad)} mismatches, first: {bad[:5]}"
