"""Each report with reference SQL equals that SQL run by DuckDB over the same tables."""

import datetime as dt

import duckdb
import pytest

from tests.helpers import assert_same, rows
from vidpulse.operators import chat as ch
from vidpulse.operators import control as ct
from vidpulse.operators import metrics as mt
from vidpulse.operators import quality as qa
from vidpulse.operators import viewers as vw
from vidpulse.plans import chat, control, metrics, viewers

TABLES = ["video_records", "metric_records", "stream_metrics", "chat_records", "chat_messages",
          "chat_submissions", "viewer_events", "control_events"]

CASES = [
    (metrics.metrics_batch_report, mt.STREAM_SUMMARY_SQL, ["stream_id"]),
    (metrics.hourly_summary, mt.HOURLY_SUMMARY_SQL, ["hour", "stream_id"]),
    (metrics.metrics_gap_report, mt.METRICS_GAP_SQL, ["stream_id", "gap_start"]),
    (chat.chat_history, ch.CHAT_HISTORY_SQL, ["stream_id", "rank"]),
    (chat.chat_store_dedup, ch.STORED_ONCE_SQL, ["id"]),
    (chat.chat_top_senders, ch.TOP_SENDERS_SQL, ["stream_id", "rank"]),
    (viewers.viewer_presence, vw.PRESENCE_SQL, ["stream_id", "sid", "join_seq"]),
    (viewers.current_viewers, vw.CURRENT_VIEWERS_SQL, ["stream_id"]),
    (viewers.watch_time, vw.WATCH_TIME_SQL, ["stream_id"]),
    (control.broadcast_control, ct.SESSIONS_SQL, ["producer_id", "started_seq"]),
    (control.stream_uptime, ct.STREAM_UPTIME_SQL, ["producer_id", "stream_id"]),
    (control.offset_gap_report, qa.OFFSET_GAPS_SQL, ["source", "partition", "after_offset"]),
    (control.retry_duplicate_report, qa.RETRY_DUPLICATES_SQL, ["stream_id"]),
    (viewers.viewer_count_timeline, vw.TIMELINE_SQL, ["seq", "stream_id"]),
    (viewers.peak_concurrent_viewers, vw.PEAK_VIEWERS_SQL, ["stream_id"]),
    (control.current_stream_status, ct.CURRENT_STATUS_SQL, ["producer_id"]),
    (control.concurrent_streams, ct.CONCURRENT_STREAMS_SQL, ["minute_start"]),
]


def _duck(tables_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        return int((v - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)).total_seconds() * 1_000_000 + 0.5) \
            if v.tzinfo else v
    return v


@pytest.mark.parametrize("tables", ["sf01", "odd_dir"])
@pytest.mark.parametrize("query,sql,key", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_equals_reference_sql(spark, request, tables, query, sql, key):
    d = request.getfixturevalue(tables)
    cur = _duck(d).execute(sql)
    names = [c[0] for c in cur.description]
    want = [{n: _norm(v) for n, v in zip(names, r)} for r in cur.fetchall()]
    got = rows(query(spark, d))
    assert_same(got, want, key, tol=1e-9, columns=names)


@pytest.mark.parametrize("tables", ["sf01", "odd_dir"])
def test_chat_submit_equals_reference_sql(spark, request, tables):
    d = request.getfixturevalue(tables)
    cur = _duck(d).execute(ch.CHAT_SUBMIT_SQL)
    want = sorted(tuple(r) for r in cur.fetchall())
    got = sorted(tuple(r) for r in chat.chat_submit(spark, d).collect())
    assert got == want
