import pickle
import zlib

import pytest
from pyspark.sql import functions as F

from tests import models
from tests.helpers import assert_same, load, rows, ts
from vidpulse.operators import frames as fr
from vidpulse.sources.codec import load_chunk
from vidpulse.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf01", "odd_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def model(tables):
    return models.video_frames(load(tables, "video_records"))


def test_video_ingest_matches_model(spark, tables, model):
    frames, _ = model
    got = rows(fr.ingest_frames(read_table(spark, tables, "video_records"), with_frame=True))
    assert_same(got, frames, ["partition", "offset"])


def test_video_rejects_match_model(spark, tables, model):
    _, rejects = model
    got = rows(fr.video_rejects(read_table(spark, tables, "video_records")))
    assert_same(got, rejects, ["partition", "offset"])


def test_rolling_stddev_matches_model(spark, tables, model):
    frames, _ = model
    got = rows(fr.rolling_latency_stddev(fr.ingest_frames(read_table(spark, tables, "video_records"))))
    assert_same(got, models.rolling_stddev(frames), ["partition", "offset"], tol=1e-7,
                columns=["latency_stddev_ms"])


def test_trailing_fps_matches_model(spark, tables, model):
    frames, _ = model
    got = rows(fr.trailing_fps(fr.ingest_frames(read_table(spark, tables, "video_records"))))
    assert_same(got, models.trailing_fps(frames), ["partition", "offset"], columns=["trailing_fps"])


def test_stalls_match_model(spark, tables, model):
    frames, _ = model
    got = rows(fr.stream_stalls(fr.ingest_frames(read_table(spark, tables, "video_records"))))
    assert_same(got, models.stalls(frames), ["stream_id", "stall_start"])


def _frames_df(spark, times, stream="s"):
    data = [(0, i, stream, ts(round(t * 1e6)), ts(round(t * 1e6)), 0.0, 10, None) for i, t in enumerate(times)]
    return spark.createDataFrame(
        data, "partition int, offset bigint, stream_id string, sent_at timestamp, received_at timestamp, "
              "latency_ms double, frame_bytes bigint, processing_us bigint")


def test_trailing_fps_worked_example(spark):
    df = _frames_df(spark, [0, 0, 1, 1.000001])
    got = [r["trailing_fps"] for r in fr.trailing_fps(df).orderBy("offset").collect()]
    assert got == [1, 2, 3, 2]


def test_exact_five_second_gap_is_not_a_stall(spark):
    df = _frames_df(spark, [0, 5, 10.5])
    got = rows(fr.stream_stalls(df))
    assert len(got) == 1
    assert got[0]["stall_start"] == 5_000_000 and got[0]["stall_end"] == 10_500_000


def test_codec_refuses_globals_without_running_them():
    # A made-up payload that would call os.system if it were run.
    evil = zlib.compress(b"cos\nsystem\n(S'echo hi'\ntR.")
    assert load_chunk(evil)[0] == "bad_pickle"
    assert load_chunk(b"not zlib")[0] == "bad_zlib"
    assert load_chunk(zlib.compress(pickle.dumps([], protocol=4)))[0] == "not_list"
    assert load_chunk(None)[0] == "null_value"


def test_export_round_trips_through_ingest(spark, sf01):
    frames = fr.ingest_frames(read_table(spark, sf01, "video_records"), with_frame=True)
    exported = fr.export_frame_records(frames)
    back = exported.select(
        F.col("source_partition").alias("partition"), F.col("source_offset").alias("offset"), "key", "value",
        F.lit(None).cast("timestamp").alias("log_time"),
        F.timestamp_micros(F.lit(0)).alias("received_at"), F.lit(None).cast("bigint").alias("processing_us"))
    again = fr.ingest_frames(back, with_frame=True).select("partition", "offset", "stream_id", "sent_at", "frame")
    want = frames.select("partition", "offset", "stream_id", "sent_at", "frame")
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, want.collect()))


def test_frame_payloads_have_no_line_breaks(spark, sf01):
    df = fr.frame_payloads(fr.ingest_frames(read_table(spark, sf01, "video_records"), with_frame=True))
    assert df.filter(F.col("image").contains("\n") | F.col("image").contains("\r")).count() == 0


def test_cap_frame_rate_keeps_one_per_slot(spark, sf01):
    capped = fr.cap_frame_rate(fr.ingest_frames(read_table(spark, sf01, "video_records")), fps=30)
    assert capped.groupBy("stream_id", "slot").count().filter("count > 1").count() == 0


def test_default_stream_accepts_legacy_first_elements(spark):
    # A made-up single-stream chunk without stream ids.
    legacy = zlib.compress(pickle.dumps([{"frame": b"abc", "timestamp": 1.5}, {"frame": b"d"}], protocol=4))
    recs = spark.createDataFrame(
        [(0, 1, None, legacy, ts(0), ts(2_000_000), None)],
        "partition int, offset bigint, key binary, value binary, log_time timestamp, received_at timestamp, "
        "processing_us bigint")
    assert fr.ingest_frames(recs).count() == 0
    got = fr.ingest_frames(recs, default_stream="solo").collect()
    assert [(r["stream_id"], r["frame_bytes"], r["latency_ms"]) for r in got] == [("solo", 3, 500.0)]


def test_first_snapshot_and_send_time_periods(spark):
    df = _frames_df(spark, [0, 1, 7])
    first = fr.frame_snapshots(df, which="first").collect()[0]
    assert first["offset"] == 0
    per = sorted((r["period_start"], r["frames"]) for r in rows(fr.frame_throughput(df, time_col="sent_at")))
    assert per == [(0, 2), (5_000_000, 1)]


def test_copies_are_left_out_without_moving_pictures(spark, sf01, tmp_path):
    """Every third record of the log stands in a second file too, and some stand twice in one file."""
    records = read_table(spark, sf01, "video_records")
    again = records.where("offset % 3 = 0")
    records.unionByName(again.limit(20)).coalesce(1).write.parquet(f"{tmp_path}/log")
    again.write.mode("append").parquet(f"{tmp_path}/log")
    doubled = spark.read.schema(records.schema).parquet(f"{tmp_path}/log")
    once = fr.records_once(doubled)
    keys = ["partition", "offset"]
    assert once.count() == records.select(*keys).distinct().count() < doubled.count()
    assert once.select(*keys).distinct().count() == once.count()
    plan = once._jdf.queryExecution().executedPlan().toString()
    assert "Exchange hashpartitioning" not in plan and plan.count("FileScan parquet") == 2
