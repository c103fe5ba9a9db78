import json
import math

from tests import models
from tests.helpers import assert_same, rows, ts
from vidpulse.operators import metrics as mt
from vidpulse.sources.tables import read_table

RECORD_SCHEMA = "partition int, offset bigint, key binary, value binary, log_time timestamp"
# A made-up valid metric record; tests change or corrupt one field at a time.
GOOD = dict(stream_id="s", timestamp=100.0, interval_sec=5.0, frame_count=3, processing_fps=0.6,
            average_latency_ms=200.0, average_processing_time_ms=2.0, average_frame_kbytes=2.0, viewer_count=2,
            kafka_last_offset=2, kafka_partition=0, latency_stddev_ms=100.0)


def _records(spark, values, log_times=None):
    data = [(0, i, None, v, ts(log_times[i] if log_times else i)) for i, v in enumerate(values)]
    return spark.createDataFrame(data, RECORD_SCHEMA)


def _j(**kw):
    return json.dumps(kw).encode()


def test_strict_rules_one_change_each(spark):
    no_sd = {k: v for k, v in GOOD.items() if k != "latency_stddev_ms"}
    cases = [
        (_j(**no_sd), None), (_j(**dict(GOOD, viewer_count=None)), "missing_field"),
        (_j(**dict(GOOD, frame_count=3.7)), None), (_j(**dict(GOOD, frame_count="3.7")), "bad_type"),
        (_j(**dict(GOOD, frame_count="7")), None), (_j(**dict(GOOD, average_latency_ms="60.2")), None),
        (b"[1]", "not_object"), (b"{bad", "bad_json"), (None, "bad_json"),
        (_j(**GOOD).replace(b"100.0}", b"NaN}"), "bad_type"), (_j(**dict(GOOD, stream_id="")), None),
        (_j(**GOOD).replace(b'"s"', b'"s\xff"'), None),
    ]
    v = mt.validated_metrics(_records(spark, [c for c, _ in cases]))
    got = {r["offset"]: r for r in v.collect()}
    assert [got[i]["reject_reason"] for i in range(len(cases))] == [w for _, w in cases]
    assert got[2]["frame_count"] == 3 and got[4]["frame_count"] == 7 and got[0]["latency_stddev_ms"] is None


def test_lenient_parse_types(spark):
    rec = _j(**dict(GOOD, frame_count="3", average_latency_ms="60.2", stream_id=5)).replace(b"100.0}", b"NaN}")
    parsed = mt.parse_metrics(_records(spark, [rec, b"{bad", b'["s", 1.0]']))
    got = {r["offset"]: r for r in parsed.collect()}
    assert got[0]["frame_count"] is None and got[0]["average_latency_ms"] is None and got[0]["stream_id"] is None
    assert math.isnan(got[0]["latency_stddev_ms"]) and got[0]["viewer_count"] == 2
    assert {r["offset"]: r["event_time"] for r in rows(parsed)}[0] == 100_000_000
    assert all(got[i]["stream_id"] is None and got[i]["timestamp"] is None for i in (1, 2))


def test_summary_is_unweighted(spark):
    stored = spark.createDataFrame(
        [(1, "s", ts(5_000_000), 5.0, 3, 0.6, 200.0, 2.0, 2.0, 2, 100.0, 2, 0, ts(0)),
         (2, "s", ts(20_000_000), 15.0, 1, 0.07, 400.0, 4.0, 4.0, 1, 129.1, 3, 0, ts(0))],
        "id bigint, stream_id string, metrics_timestamp timestamp, interval_sec float, frame_count int, "
        "processing_fps float, average_latency_ms float, average_processing_time_ms float, "
        "average_frame_kbytes float, viewer_count int, latency_stddev_ms float, kafka_last_offset bigint, "
        "kafka_partition int, created_at timestamp")
    r = mt.stream_summary(stored).collect()[0]
    assert abs(r["overall_avg_fps"] - 0.335) < 1e-6 and r["overall_max_viewers"] == 2
    assert r["overall_avg_latency"] == 300.0 and r["total_frames_recorded"] == 4


def test_sliding_windows_hold_each_record_three_times(spark):
    recs = [_j(**dict(GOOD, timestamp=5.0, frame_count=3)), _j(**dict(GOOD, timestamp=20.0, frame_count=1))]
    h = mt.sliding_stream_health(mt.parse_metrics(_records(spark, recs)))
    got = sorted((r["window_start"], r["frames_in_window"]) for r in rows(h))
    assert got == [(-20_000_000, 3), (-10_000_000, 3), (0, 4), (10_000_000, 1), (20_000_000, 1)]


def test_late_report_matches_model(spark, sf01):
    parsed = mt.parse_metrics(read_table(spark, sf01, "metric_records"))
    want = models.late_metrics(rows(parsed))
    got = rows(mt.late_metric_report(parsed))
    assert_same(got, want, ["partition", "offset"], columns=["behind_ms", "windows_missed"])


def test_late_report_worked_example(spark):
    times = [100, 105, 200, 205, 101, 185]
    batch = [0, 0, 1, 2, 3, 3]
    recs = [_j(**dict(GOOD, timestamp=float(t))) for t in times]
    parsed = mt.parse_metrics(_records(spark, recs, log_times=[b * 1_000_000 for b in batch]))
    got = {r["offset"]: r["windows_missed"] for r in mt.late_metric_report(parsed).collect()}
    # The row at 101 is behind the bound with all its windows closed; 185 misses only one window.
    assert got == {4: 3, 5: 1}


def test_writer_keeps_one_row_per_key(spark, sf01):
    rows_ = mt.metric_rows(mt.validated_metrics(read_table(spark, sf01, "metric_records")))
    assert rows_.groupBy("stream_id", "metrics_timestamp").count().filter("count > 1").count() == 0


def test_upsert_twice_adds_nothing(spark, sf01):
    new = mt.metric_rows(mt.validated_metrics(read_table(spark, sf01, "metric_records")))
    stored = read_table(spark, sf01, "stream_metrics")
    once = mt.metrics_upsert(new, stored)
    as_stored = once.select(once["stored_id"].alias("id"),
                            *[c for c in once.columns if c not in ("origin", "stored_id")])
    again = mt.metrics_upsert(new, as_stored.withColumn("created_at", as_stored["metrics_timestamp"]))
    assert again.filter("origin = 'new'").count() == 0
    assert once.count() == stored.count() + once.filter("origin = 'new'").count()
