"""The video topic's record codec, run on executors over Arrow batches.

A producer sends each frame as a zlib-compressed pickle of a list of
dicts (``frame``, ``timestamp``, ``stream_id``, ``frame_bytes``).  Decoding
here is data-only: the unpickler refuses every global, so a record that
names a class or function is rejected without running anything.  Nothing else of the job runs in Python: the
decoded rows go back to Spark for deduplication, joins and windows.
"""

from __future__ import annotations

import io
import pickle
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from vidpulse.functions.jsonrec import LATEST_SECONDS, text_of

# Records decoded at a time: bounds the Python copies of frame payloads per worker.
SLICE_ROWS = 256

# Reject reasons, in the order they are tested.
NULL_VALUE = "null_value"
BAD_ZLIB = "bad_zlib"
BAD_PICKLE = "bad_pickle"
NOT_LIST = "not_list"
NOT_DICT = "not_dict"
MISSING_FIELD = "missing_field"


class _DataOnlyUnpickler(pickle.Unpickler):
    """Unpickler for plain data: lists, dicts, bytes, strings and numbers."""

    def find_class(self, module: str, name: str):
        raise pickle.UnpicklingError(f"refused global {module}.{name}")

    def persistent_load(self, pid):
        raise pickle.UnpicklingError("refused persistent id")


def _inflate(value: bytes) -> bytes | None:
    d = zlib.decompressobj()
    try:
        out = d.decompress(value)
    except zlib.error:
        return None
    return out if d.eof else None


def load_chunk(value: bytes | None) -> tuple[str | None, object]:
    """Decode one record value: ``(reason, None)`` or ``(None, chunk)``."""
    if value is None:
        return NULL_VALUE, None
    raw = _inflate(value)
    if raw is None:
        return BAD_ZLIB, None
    try:
        chunk = _DataOnlyUnpickler(io.BytesIO(raw)).load()
    except Exception:
        return BAD_PICKLE, None
    if not isinstance(chunk, list) or not chunk:
        return NOT_LIST, None
    return None, chunk


def _as_bytes(x) -> bytes | None:
    if isinstance(x, (bytes, bytearray, memoryview)):
        return bytes(x)
    if isinstance(x, str):
        return text_of(x).encode("utf-8")
    return None


def _as_text(x) -> str | None:
    if isinstance(x, (bytes, bytearray)):
        return bytes(x).decode("utf-8", "replace")
    return text_of(x)


def _sent_micros(x) -> int | None:
    if isinstance(x, bool) or not isinstance(x, (int, float)):
        return None
    return round(x * 1_000_000) if abs(x) < LATEST_SECONDS else None


def _element(e: dict, with_frame: bool) -> tuple:
    frame = _as_bytes(e.get("frame"))
    size = e.get("frame_bytes")
    if isinstance(size, bool) or not isinstance(size, int) or not -(2 ** 63) <= size < 2 ** 63:
        size = len(frame) if frame is not None else None
    return (_as_text(e.get("stream_id")), _sent_micros(e.get("timestamp")), size,
            frame if with_frame else None)


DECODED_FIELDS = [
    StructField("reject_reason", StringType()),
    StructField("element_index", IntegerType()),
    StructField("chunk_size", IntegerType()),
    StructField("element_stream_id", StringType()),
    StructField("sent_us", LongType()),
    StructField("element_frame_bytes", LongType()),
    StructField("frame", BinaryType()),
]
_ARROW_DECODED = [
    ("reject_reason", pa.string()), ("element_index", pa.int32()), ("chunk_size", pa.int32()),
    ("element_stream_id", pa.string()), ("sent_us", pa.int64()), ("element_frame_bytes", pa.int64()),
    ("frame", pa.binary()),
]


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, SLICE_ROWS):
            yield batch.slice(start, SLICE_ROWS)


def _decode_batches(batches: Iterator[pa.RecordBatch], keep: list[str], mode: str,
                    with_frame: bool, default_stream: str | None = None) -> Iterator[pa.RecordBatch]:
    for batch in _slices(batches):
        values = batch.column("value").to_pylist()
        take: list[int] = []
        rows: list[tuple] = []
        for i, value in enumerate(values):
            reason, chunk = load_chunk(value)
            if reason is not None:
                take.append(i)
                rows.append((reason, None, None, None, None, None, None))
                continue
            n = len(chunk)
            if mode == "first":
                head = chunk[0]
                if not isinstance(head, dict):
                    take.append(i)
                    rows.append((NOT_DICT, None, n, None, None, None, None))
                elif "frame" not in head or ("stream_id" not in head and default_stream is None):
                    take.append(i)
                    rows.append((MISSING_FIELD, None, n, None, None, None, None))
                else:
                    if "stream_id" not in head:
                        head = dict(head, stream_id=default_stream)
                    take.append(i)
                    rows.append((None, 0, n, *_element(head, with_frame)))
            else:
                for j, e in enumerate(chunk):
                    if isinstance(e, dict) and "frame" in e:
                        take.append(i)
                        rows.append((None, j, n, *_element(e, with_frame)))
        idx = pa.array(take, type=pa.int64())
        arrays = [batch.column(c).take(idx) for c in keep]
        cols = list(zip(*rows)) if rows else [[] for _ in _ARROW_DECODED]
        arrays += [pa.array(list(vals), type=t) for vals, (_, t) in zip(cols, _ARROW_DECODED)]
        names = keep + [n for n, _ in _ARROW_DECODED]
        yield pa.RecordBatch.from_arrays(arrays, names=names)


def decode_chunks(records: DataFrame, mode: str = "first", with_frame: bool = False,
                  default_stream: str | None = None) -> DataFrame:
    """Decode each record's chunk on executors.

    ``mode="first"`` gives one row per record: the first element's fields,
    or a ``reject_reason`` (null value, bad zlib, bad pickle, not a
    non-empty list, first element not a dict, no ``frame``/``stream_id``).
    ``mode="all"`` gives one row per element that is a dict with a
    ``frame``, plus one reject row per undecodable record.  Frame bytes are
    carried only when ``with_frame`` is set, to keep them out of shuffles.
    ``default_stream`` is the single-stream server's rule: a first element
    without ``stream_id`` belongs to that stream instead of being rejected.
    """
    keep = [c for c in records.columns if c != "value"]
    schema = StructType([f for f in records.schema.fields if f.name != "value"] + DECODED_FIELDS)

    def run(batches):
        return _decode_batches(batches, keep, mode, with_frame, default_stream)

    return records.mapInArrow(run, schema)


def _pack(frame: bytes, sent_us: int, stream_id: str, frame_bytes: int) -> bytes:
    element = {"frame": frame, "timestamp": sent_us / 1_000_000, "stream_id": stream_id,
               "frame_bytes": frame_bytes}
    return zlib.compress(pickle.dumps([element], protocol=4))


def _encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in _slices(batches):
        frames = batch.column("frame").to_pylist()
        sent = batch.column("sent_us").to_pylist()
        streams = batch.column("stream_id").to_pylist()
        keys, values = [], []
        for f, s, sid in zip(frames, sent, streams):
            f = f or b""
            keys.append(sid.encode("utf-8") if sid is not None else None)
            values.append(_pack(f, s, sid, len(f)))
        yield pa.RecordBatch.from_arrays(
            [batch.column("source_partition"), batch.column("source_offset"),
             pa.array(keys, type=pa.binary()), pa.array(values, type=pa.binary())],
            names=["source_partition", "source_offset", "key", "value"])


EXPORT_SCHEMA = StructType([
    StructField("source_partition", IntegerType()), StructField("source_offset", LongType()),
    StructField("key", BinaryType()), StructField("value", BinaryType()),
])


def encode_frames(frames: DataFrame) -> DataFrame:
    """Pack each frame row as a one-element chunk record keyed by its stream."""
    from pyspark.sql import functions as F

    src = frames.select(F.col("partition").alias("source_partition"), F.col("offset").alias("source_offset"),
                        "stream_id", F.unix_micros("sent_at").alias("sent_us"), "frame")
    return src.mapInArrow(_encode_batches, EXPORT_SCHEMA)
