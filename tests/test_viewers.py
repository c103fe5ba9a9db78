import datetime as dt

import pytest

from tests import models
from tests.helpers import assert_same, load, rows, ts
from vidpulse.operators import frames as fr
from vidpulse.operators import intervals as iv
from vidpulse.operators import viewers as vw
from vidpulse.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf01", "odd_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_presence_matches_model(spark, tables):
    want = models.presence(load(tables, "viewer_events"))
    got = rows(vw.viewer_presence(read_table(spark, tables, "viewer_events")))
    assert_same(got, want, ["stream_id", "sid", "join_seq"])


def test_timeline_matches_model(spark, tables):
    want = models.timeline(load(tables, "viewer_events"))
    got = rows(vw.viewer_count_timeline(read_table(spark, tables, "viewer_events")))
    assert_same(got, want, ["seq", "stream_id"], columns=["viewer_count"])


def _events(spark, seq_rows):
    data = [(sid, i, ts(i * 1_000_000), action, stream) for i, (sid, action, stream) in enumerate(seq_rows)]
    return spark.createDataFrame(data, "sid string, seq bigint, event_time timestamp, action string, stream_id string")


def test_timeline_worked_example(spark):
    ev = _events(spark, [("a", "join", "x"), ("a", "join", "x"), ("b", "join", "x"), ("a", "join", "y"),
                         ("c", "join", ""), ("a", "disconnect", None), ("c", "disconnect", None)])
    got = [(r["seq"], r["stream_id"], r["viewer_count"])
           for r in vw.viewer_count_timeline(ev).orderBy("seq", "stream_id").collect()]
    assert got == [(0, "x", 1), (1, "x", 1), (2, "x", 2), (3, "y", 1), (5, "x", 1), (5, "y", 0)]


def test_watched_frames_and_deliveries_match_brute_force(spark, tables):
    frames, _ = models.video_frames(load(tables, "video_records"))
    memb = models.presence(load(tables, "viewer_events"))
    by_stream = {}
    for m in memb:
        by_stream.setdefault(m["stream_id"], []).append(m)
    deliveries = []
    for f in frames:
        for m in by_stream.get(f["stream_id"], []):
            if m["joined_at"] <= f["received_at"] and (m["left_at"] is None or f["received_at"] < m["left_at"]):
                deliveries.append({"partition": f["partition"], "offset": f["offset"], "sid": m["sid"],
                                   "stream_id": f["stream_id"], "received_at": f["received_at"],
                                   "frame_bytes": f["frame_bytes"]})
    watched = models.distinct_by(deliveries, "partition", "offset")
    fdf = fr.ingest_frames(read_table(spark, tables, "video_records"))
    pdf = vw.viewer_presence(read_table(spark, tables, "viewer_events"))
    assert_same(rows(vw.room_deliveries(fdf, pdf)), deliveries, ["partition", "offset", "sid"])
    assert_same(rows(vw.watched_frames(fdf, pdf)), [{k: w[k] for k in ("partition", "offset", "stream_id",
                                                                      "received_at")} for w in watched],
                ["partition", "offset"])


def test_interval_metrics_match_consumer_loop(spark, tables):
    frames, _ = models.video_frames(load(tables, "video_records"))
    memb = models.presence(load(tables, "viewer_events"))
    want = models.interval_metrics(frames, memb)
    fdf = fr.ingest_frames(read_table(spark, tables, "video_records"))
    pdf = vw.viewer_presence(read_table(spark, tables, "viewer_events"))
    got = rows(iv.interval_metrics(fdf, pdf))
    assert_same(got, want, ["stream_id", "tick"], tol=1e-9)


def test_interval_metrics_worked_example(spark):
    frames = spark.createDataFrame(
        [(0, i, "s", ts(r * 1_000_000 - lat * 1000), ts(r * 1_000_000), float(lat), b, p * 1000)
         for i, (r, lat, p, b) in enumerate([(1, 100, 1, 1024), (2, 200, 2, 2048), (3, 300, 3, 3072),
                                             (17, 400, 4, 4096)])]
        + [(1, 9, "t", ts(4_950_000), ts(4_950_000), 0.0, 100, None)],
        "partition int, offset bigint, stream_id string, sent_at timestamp, received_at timestamp, "
        "latency_ms double, frame_bytes bigint, processing_us bigint")
    presence = spark.createDataFrame(
        [("s", "a", ts(0), None, 0), ("s", "b", ts(4_000_000), ts(12_000_000), 1)],
        "stream_id string, sid string, joined_at timestamp, left_at timestamp, join_seq bigint")
    got = {(r["stream_id"], r["tick"]): r for r in rows(iv.interval_metrics(frames, presence))}
    a = got[("s", 5_000_000)]
    assert (a["interval_sec"], a["frame_count"], a["processing_fps"], a["average_latency_ms"],
            a["average_processing_time_ms"], a["average_frame_kbytes"], a["viewer_count"],
            a["kafka_last_offset"], a["latency_stddev_ms"]) == (5.0, 3, 0.6, 200.0, 2.0, 2.0, 2, 2, 100.0)
    b = got[("s", 20_000_000)]
    assert (b["interval_sec"], b["frame_count"], b["processing_fps"], b["viewer_count"],
            b["latency_stddev_ms"]) == (15.0, 1, 0.07, 1, 129.1)
    t = got[("t", 10_000_000)]
    assert (t["interval_sec"], t["processing_fps"], t["viewer_count"], t["latency_stddev_ms"]) == \
        (5.05, 0.2, 0, None)
    assert len(got) == 3


def test_deliveries_of_an_item_lie_together(spark):
    start = dt.datetime(2026, 3, 9, tzinfo=dt.timezone.utc)
    items = spark.createDataFrame([(i, "s", start + dt.timedelta(seconds=i)) for i in range(50)], "id int, stream_id string, at timestamp")
    presence = spark.createDataFrame([("s", f"viewer{i}", start, None) for i in range(40)],
                                     "stream_id string, sid string, joined_at timestamp, left_at timestamp")
    ids = [r.id for r in vw.deliveries(items, "at", presence).collect()]
    assert len(ids) == 50 * 40
    assert sum(a != b for a, b in zip(ids, ids[1:])) == 49


def test_chat_deliveries_match_brute_force(spark, tables):
    from vidpulse.operators import chat as ch

    memb = models.presence(load(tables, "viewer_events"))
    feed = ch.live_chat_broadcast(read_table(spark, tables, "chat_records"), with_arrival=True)
    pdf = vw.viewer_presence(read_table(spark, tables, "viewer_events"))
    got = rows(ch.chat_deliveries(feed, pdf))
    want = []
    for f in rows(feed):
        for m in memb:
            if m["stream_id"] == f["stream_id"] and m["joined_at"] <= f["log_time"] and \
                    (m["left_at"] is None or f["log_time"] < m["left_at"]):
                want.append({"id": f["id"], "sid": m["sid"]})
    assert_same(got, want, ["id", "sid"], columns=["id", "sid"])


def test_frames_watched_by_anyone(spark):
    """Made-up memberships that overlap, touch, hold nothing or never end, against every frame time around them."""
    at = lambda s: None if s is None else dt.datetime.fromtimestamp(1_773_000_000 + s, dt.timezone.utc)
    for spans in ([(10, 20), (15, 18), (20, 30), (40, 40), (50, 7300), (60, 70)], [(5, 6), (9000, None), (9500, 9600)], [(4, 4)], []):
        presence = spark.createDataFrame([(f"s{i}", at(a), at(b)) for i, (a, b) in enumerate(spans)],
                                         "stream_id string, joined_at timestamp, left_at timestamp")
        times = [0, 4, 5, 6, 9, 10, 19, 20, 29, 30, 39, 40, 49, 50, 3700, 7299, 7300, 9000, 20_000]
        frames = spark.createDataFrame([(0, t, None, at(t)) for t in times], "partition int, offset long, stream_id string, received_at timestamp")
        got = {r.offset for r in vw.watched_frames(frames, presence, scope="any").collect()}
        assert got == {t for t in times if any(a <= t and (b is None or t < b) for a, b in spans)}
