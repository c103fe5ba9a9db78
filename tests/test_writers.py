import os

import pyarrow as pa
import pyarrow.parquet as pq

from tests.test_streaming import _split
from vidpulse.operators import chat as ch
from vidpulse.operators import metrics as mt
from vidpulse.schemas import CHAT_MESSAGES, STREAM_METRICS
from vidpulse.session import work_dir
from vidpulse.sources.tables import read_table
from vidpulse.streaming import writers


def _drop_last_commit(ck):
    commits = [c for c in os.listdir(os.path.join(ck, "commits")) if c.isdigit()]
    last = max(commits, key=int)
    for name in (last, f".{last}.crc"):
        p = os.path.join(ck, "commits", name)
        if os.path.exists(p):
            os.remove(p)


def test_chat_writer_migrates_stores_once_and_resumes(spark, sf01):
    base = work_dir(spark, "chat-writer")
    src, table = os.path.join(base, "in"), os.path.join(base, "table")
    os.makedirs(src)
    os.makedirs(table)
    # A table from before the stream_id column existed.
    old = pa.table({"id": [1], "sender_sid": ["User_old"], "message_text": ["hello"],
                    "timestamp": pa.array([0], pa.timestamp("us", tz="UTC")), "kafka_offset": [1],
                    "kafka_partition": pa.array([0], pa.int32()), "created_at": pa.array([0], pa.timestamp("us", tz="UTC"))})
    pq.write_table(old, os.path.join(table, "old.parquet"))
    files = _split(os.path.join(sf01, "chat_records.parquet"), base, 3)
    for f in files[:2]:
        os.link(f, os.path.join(src, os.path.basename(f)))
    writers.run_chat_writer(spark, src, table, base, trigger={"availableNow": True})
    _drop_last_commit(f"{base}/checkpoint")
    os.link(files[2], os.path.join(src, os.path.basename(files[2])))
    writers.run_chat_writer(spark, src, table, base, trigger={"availableNow": True})
    stored = writers.read_table_files(spark, table, CHAT_MESSAGES, {"stream_id": ""})
    assert stored.filter("id = 1 AND stream_id = ''").count() == 1
    want = ch.chat_rows(ch.validated_chat(read_table(spark, sf01, "chat_records")))
    got = stored.filter("id != 1").select("kafka_partition", "kafka_offset", "stream_id", "sender_sid",
                                          "message_text", "timestamp")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    v = ch.validated_chat(read_table(spark, sf01, "chat_records"))
    stats = writers.writer_stats(spark, base).agg({"processed": "sum", "errors": "sum"}).collect()[0]
    assert stats["sum(processed)"] == v.filter("reject_reason IS NULL").count()
    assert stats["sum(errors)"] == v.filter("reject_reason IS NOT NULL").count()
    q = writers.read_table_files(spark, f"{base}/quarantine", writers.QUARANTINE)
    assert q.count() == stats["sum(errors)"]


def test_metrics_writer_appends_each_key_once(spark, sf01):
    base = work_dir(spark, "metrics-writer")
    src, table = os.path.join(base, "in"), os.path.join(base, "table")
    os.makedirs(src)
    for f in _split(os.path.join(sf01, "metric_records.parquet"), base, 3):
        os.link(f, os.path.join(src, os.path.basename(f)))
    writers.run_metrics_writer(spark, src, table, base, trigger={"availableNow": True})
    _drop_last_commit(f"{base}/checkpoint")
    writers.run_metrics_writer(spark, src, table, base, trigger={"availableNow": True})
    stored = writers.read_table_files(spark, table, STREAM_METRICS)
    assert stored.groupBy("stream_id", "metrics_timestamp").count().filter("count > 1").count() == 0
    want = mt.metric_rows(mt.validated_metrics(read_table(spark, sf01, "metric_records")))
    assert stored.count() == want.count()
