import json

import pytest

from tests import models
from tests.helpers import assert_same, load, rows, ts, us
from vidpulse.operators import chat as ch
from vidpulse.sources.tables import read_table

RECORD_SCHEMA = "partition int, offset bigint, key binary, value binary, log_time timestamp"


@pytest.fixture(scope="module", params=["sf01", "odd_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


def test_validate_chat_matches_model(spark, tables):
    want = models.validate_chat(load(tables, "chat_records"))
    got = rows(ch.validate_chat(read_table(spark, tables, "chat_records")))
    assert_same(got, want, ["partition", "offset"])


def _records(spark, values):
    data = [(0, i, None, v, ts(i)) for i, v in enumerate(values)]
    return spark.createDataFrame(data, RECORD_SCHEMA)


def _j(**kw):
    return json.dumps(kw).encode()


def test_chat_rules_one_change_each(spark):
    # Made-up chat records for the test; each case corrupts one thing on purpose.
    base = dict(stream_id="s", sender="User_abcdef", text="a made-up line", timestamp=52.25)
    cases = [
        (b"", "empty"), (None, "empty"), (b"\xff", "bad_utf8"), (b"{bad", "bad_json"),
        (_j(sender="User_made01", text="no room named", timestamp=12.5), "no_stream_id"),
        (_j(**{k: v for k, v in base.items() if k != "text"}), "missing_field"),
        (_j(**dict(base, stream_id="   ")), "blank_stream_id"),
        (_j(**dict(base, stream_id=0)), "no_stream_id"), (_j(**dict(base, stream_id=[])), "no_stream_id"),
        (_j(**dict(base, timestamp="soon")), "bad_timestamp"), (_j(**dict(base, timestamp=None)), "bad_timestamp"),
        (_j(**dict(base, timestamp="12.5")), None), (_j(**dict(base, sender="x" * 50)), None),
        (_j(**dict(base, sender=None)), None), (b"[1, 2]", "no_stream_id"),
    ]
    v = ch.validated_chat(_records(spark, [c for c, _ in cases]))
    got = {r["offset"]: r["reject_reason"] for r in v.collect()}
    assert [got[i] for i in range(len(cases))] == [want for _, want in cases]
    stored = {r["kafka_offset"]: r for r in ch.chat_rows(v).collect()}
    assert stored[12]["sender_sid"] == "x" * 40
    assert stored[13]["sender_sid"] == "None"
    assert us(stored[11]["timestamp"]) == 12_500_000


def test_submit_strips_and_prefixes(spark):
    # Made-up browser submissions for the test.
    subs = spark.createDataFrame(
        [("abcdefgh", " s1　", "\t hi \n", ts(1_500_000)), ("abcdefgh", "s1", "  \u001c ", ts(2)),
         ("abcdefgh", None, "x", ts(3))],
        "sid string, stream_id string, message string, submitted_at timestamp")
    got = ch.chat_submit(subs).collect()
    assert len(got) == 1
    r = got[0]
    assert (r["sender"], r["text"], r["stream_id"], r["timestamp"]) == ("User_abcdef", "hi", "s1", 1.5)


def test_history_keeps_newest_hundred_oldest_first(spark):
    # Made-up stored messages for the test.
    msgs = spark.createDataFrame(
        [(i, "s", "u", f"m{i}", ts(i * 1_000_000), i, 0, ts(i)) for i in range(1, 121)],
        "id bigint, stream_id string, sender_sid string, message_text string, timestamp timestamp, "
        "kafka_offset bigint, kafka_partition int, created_at timestamp")
    hist = ch.chat_history(msgs)
    got = [(r["rank"], r["text"]) for r in hist.orderBy("rank").collect()]
    assert got[0] == (1, "m21") and got[-1] == (100, "m120") and len(got) == 100
    # No live chat: the pane keeps all history.
    empty_feed = spark.createDataFrame(
        [], "id string, stream_id string, sender string, text string, timestamp double, log_time timestamp, "
            "partition int, offset bigint")
    assert ch.chat_view_merge(hist, empty_feed).count() == 100
    # Live message 121, delivered twice: the pane holds the last 20.
    feed = spark.createDataFrame(
        [("0-121", "s", "u", "m121", 121.0, ts(200_000_000), 0, 121)] * 2, empty_feed.schema)
    merged = ch.chat_view_merge(hist, feed).orderBy("position").collect()
    assert [r["text"] for r in merged] == [f"m{i}" for i in range(102, 122)]
    assert merged[-1]["origin"] == "live"


def test_publish_json_records_keeps_nulls(spark):
    from vidpulse.sources.sinks import publish_json_records

    df = spark.createDataFrame([("s", None, 1.5)], "stream_id string, sender string, timestamp double")
    out = publish_json_records(df, key="stream_id").collect()[0]
    assert out["key"] == b"s"
    assert json.loads(out["value"]) == {"stream_id": "s", "sender": None, "timestamp": 1.5}
