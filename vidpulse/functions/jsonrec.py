"""Exact JSON classification of metric and chat records.

The platform's writers parse records with Python's ``json`` module: bare
``NaN``/``Infinity`` tokens are numbers, a repeated key keeps its last value
and trailing text is an error.  Spark's JSON readers differ on each point
(``from_json`` also fills fields of truncated text), so the per-record
decision runs here, vectorised over Arrow batches.  Each function returns a
struct of typed fields; deduplication, windows and joins stay in Spark.
"""

from __future__ import annotations

import json
import math
import re

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

_INT_TEXT = re.compile(r"^\s*[+-]?\d+\s*$")
_DECIMAL_TEXT = re.compile(r"^\s*[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*$")

INT32 = (-(2 ** 31), 2 ** 31 - 1)
INT64 = (-(2 ** 63), 2 ** 63 - 1)
# Times of record lie within this many seconds of 1970: half of what a timestamp holds.
LATEST_SECONDS = 2 ** 62 / 1_000_000

METRIC_NUMERIC = [
    ("timestamp", "float"), ("interval_sec", "float"), ("frame_count", "int32"),
    ("processing_fps", "float"), ("average_latency_ms", "float"),
    ("average_processing_time_ms", "float"), ("average_frame_kbytes", "float"),
    ("viewer_count", "int32"), ("kafka_last_offset", "int64"), ("kafka_partition", "int32"),
    ("latency_stddev_ms", "float"),
]
REQUIRED_METRIC_FIELDS = ["stream_id"] + [n for n, _ in METRIC_NUMERIC if n != "latency_stddev_ms"]

_SPARK = {"float": DoubleType(), "int32": IntegerType(), "int64": LongType()}

METRIC_STRUCT = StructType(
    [StructField("reject_reason", StringType()), StructField("stream_id", StringType())]
    + [StructField(n, _SPARK[k]) for n, k in METRIC_NUMERIC]
)


def _is_number(x) -> bool:
    return isinstance(x, (int, float)) and not isinstance(x, bool)


def text_of(x) -> str | None:
    """``x`` as text that every encoder accepts: half a surrogate pair becomes U+FFFD."""
    if x is None:
        return None
    try:
        text = x if isinstance(x, str) else str(x)
    except (ValueError, RecursionError):  # a whole number too long to print
        return "\ufffd"
    return text if text.isascii() else text.encode("utf-16", "surrogatepass").decode("utf-16", "replace")


def _float(x) -> float | None:
    """A number or numeric text as a finite float."""
    try:
        v = float(x)
    except (ValueError, OverflowError):
        return None
    return v if math.isfinite(v) else None


def _in(v: int, bounds: tuple[int, int]) -> bool:
    return bounds[0] <= v <= bounds[1]


def _load(value, errors: str):
    """``(ok, obj)`` for a record value decoded with ``errors``."""
    if value is None:
        return False, None
    try:
        return True, json.loads(bytes(value).decode("utf-8", errors))
    except (ValueError, RecursionError):
        return False, None


# ---- metrics, strict: the table writer's rules --------------------------------

def _strict_number(x, kind: str):
    """Convert a field the way the writer does; ``(ok, value)``."""
    if kind == "float":
        v = _float(x) if _is_number(x) or isinstance(x, str) else None
        return v is not None, v
    if _is_number(x):
        if isinstance(x, float) and not math.isfinite(x):
            return False, None
        v = int(x)
    elif isinstance(x, str) and _INT_TEXT.match(x) and len(x) < 1000:
        v = int(x)
    else:
        return False, None
    return (True, v) if _in(v, INT32 if kind == "int32" else INT64) else (False, None)


def strict_metric(value) -> dict:
    """Classify one metric record by the table writer's rules."""
    row = {"reject_reason": None, "stream_id": None, **{n: None for n, _ in METRIC_NUMERIC}}
    ok, obj = _load(value, "ignore")
    if not ok:
        row["reject_reason"] = "bad_json"
        return row
    if not isinstance(obj, dict):
        row["reject_reason"] = "not_object"
        return row
    if any(obj.get(k) is None for k in REQUIRED_METRIC_FIELDS):
        row["reject_reason"] = "missing_field"
        return row
    sid = obj["stream_id"]
    out = {"stream_id": text_of(sid)}
    for name, kind in METRIC_NUMERIC:
        x = obj.get(name)
        if x is None:
            out[name] = None
            continue
        good, v = _strict_number(x, kind)
        if not good or name == "timestamp" and abs(v) >= LATEST_SECONDS:
            row["reject_reason"] = "bad_type"
            return row
        out[name] = v
    row.update(out)
    return row


# ---- metrics, lenient: the live job's typed read -------------------------------

def _lenient_number(x, kind: str):
    if kind == "float":
        return float(x) if _is_number(x) and (not isinstance(x, int) or abs(x) < 2 ** 1023) else None
    if isinstance(x, int) and not isinstance(x, bool):
        return x if _in(x, INT32 if kind == "int32" else INT64) else None
    return None


def lenient_metric(value) -> dict:
    """Read one metric record leniently: fields of the wrong JSON type are null."""
    row = {"reject_reason": None, "stream_id": None, **{n: None for n, _ in METRIC_NUMERIC}}
    ok, obj = _load(value, "replace")
    if not ok or not isinstance(obj, dict):
        return row
    sid = obj.get("stream_id")
    row["stream_id"] = text_of(sid) if isinstance(sid, str) else None
    for name, kind in METRIC_NUMERIC:
        row[name] = _lenient_number(obj.get(name), kind)
    return row


def _arrow_type(dt):
    import pyarrow as pa

    return {StringType: pa.string(), DoubleType: pa.float64(), IntegerType: pa.int32(),
            LongType: pa.int64(), BooleanType: pa.bool_()}[type(dt)]


def classify(records: DataFrame, fn, fields: StructType, keep_value: bool = False) -> DataFrame:
    """Append ``fn(value)``'s fields to every record, computed over Arrow batches.

    Arrow keeps a parsed ``NaN`` apart from a null, which a pandas
    round trip would not.
    """
    import pyarrow as pa

    keep = [c for c in records.columns if keep_value or c != "value"]
    names = [f.name for f in fields.fields]
    types = [_arrow_type(f.dataType) for f in fields.fields]
    schema = StructType([f for f in records.schema.fields if f.name in keep] + list(fields.fields))

    def run(batches):
        for batch in batches:
            rows = [fn(v) for v in batch.column("value").to_pylist()]
            arrays = [batch.column(c) for c in keep]
            arrays += [pa.array([r[n] for r in rows], type=t) for n, t in zip(names, types)]
            yield pa.RecordBatch.from_arrays(arrays, names=keep + names)

    return records.mapInArrow(run, schema)


def strict_metrics(records: DataFrame) -> DataFrame:
    """Records with the 12 metric fields converted by the writer's rules, plus ``reject_reason``."""
    return classify(records, strict_metric, METRIC_STRUCT)


def lenient_metrics(records: DataFrame) -> DataFrame:
    """Records with the 12 metric fields, null where absent or not of their JSON type."""
    return classify(records, lenient_metric, METRIC_STRUCT)


# ---- chat ---------------------------------------------------------------------

CHAT_STRUCT = StructType([
    StructField("reject_reason", StringType()),
    StructField("is_object", BooleanType()),
    StructField("stream_id", StringType()),
    StructField("sender", StringType()),
    StructField("text", StringType()),
    StructField("timestamp", DoubleType()),
    StructField("store_stream_id", StringType()),
    StructField("store_sender", StringType()),
    StructField("store_text", StringType()),
    StructField("store_ts_us", LongType()),
])


def _store_ts_us(x) -> int | None:
    v = _float(x) if _is_number(x) or isinstance(x, str) and _DECIMAL_TEXT.match(x) else None
    return round(v * 1_000_000) if v is not None and abs(v) < LATEST_SECONDS else None


def chat_record(value) -> dict:
    """Classify one chat record by the chat writer's rules and extract its fields."""
    row = {f.name: None for f in CHAT_STRUCT.fields}
    row["is_object"] = False
    if value is None or len(value) == 0:
        row["reject_reason"] = "empty"
        return row
    try:
        text = bytes(value).decode("utf-8")
    except UnicodeDecodeError:
        row["reject_reason"] = "bad_utf8"
        return row
    try:
        obj = json.loads(text)
    except (ValueError, RecursionError):
        row["reject_reason"] = "bad_json"
        return row
    if not isinstance(obj, dict):
        row["reject_reason"] = "no_stream_id"
        return row
    row["is_object"] = True
    for k in ("stream_id", "sender", "text"):
        v = obj.get(k)
        row[k] = text_of(v) if isinstance(v, str) else None
    ts = obj.get("timestamp")
    if _is_number(ts):
        row["timestamp"] = float(ts) if not isinstance(ts, int) or abs(ts) < 2 ** 1023 else None
    sid = obj.get("stream_id")
    if not sid:
        row["reject_reason"] = "no_stream_id"
        return row
    if any(k not in obj for k in ("sender", "text", "timestamp")):
        row["reject_reason"] = "missing_field"
        return row
    stripped = text_of(sid).strip()
    if not stripped:
        row["reject_reason"] = "blank_stream_id"
        return row
    us = _store_ts_us(ts)
    if us is None:
        row["reject_reason"] = "bad_timestamp"
        return row
    row["store_stream_id"] = stripped
    row["store_sender"] = text_of(str(obj["sender"])[:40])
    row["store_text"] = text_of(str(obj["text"]))
    row["store_ts_us"] = us
    return row


def chat_classified(records: DataFrame) -> DataFrame:
    """Records with the chat writer's ``reject_reason``, the typed fields and the stored forms."""
    return classify(records, chat_record, CHAT_STRUCT)
