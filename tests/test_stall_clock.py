import os
import pickle
import time
import zlib

import pyarrow as pa
import pyarrow.parquet as pq

from tests.helpers import rows
from vidpulse.session import work_dir
from vidpulse.streaming import live


def test_processing_clock_alerts_a_silent_platform(spark):
    base = work_dir(spark, "stall-clock")
    src = os.path.join(base, "in")
    os.makedirs(src)
    # Two made-up frames of one stream, then silence.
    values = [zlib.compress(pickle.dumps([{"frame": b"x", "timestamp": t, "stream_id": "s", "frame_bytes": 1}],
                                         protocol=4)) for t in (1.0, 2.0)]
    ts = pa.array([1_000_000, 2_000_000], pa.timestamp("us", tz="UTC"))
    pq.write_table(pa.table({"partition": pa.array([0, 0], pa.int32()), "offset": pa.array([1, 2], pa.int64()),
                             "key": pa.array([b"s", b"s"]), "value": pa.array(values), "log_time": ts,
                             "received_at": ts, "processing_us": pa.array([None, None], pa.int64())}),
                   os.path.join(src, "part-0.parquet"))
    queries = live.run_stall_alerts(spark, src, base, trigger={"processingTime": "1 second"}, clock="processing")
    try:
        deadline = time.time() + 60
        got = []
        while time.time() < deadline and not got:
            time.sleep(2)
            got = rows(live.read_batches(spark, f"{base}/alerts", live.ALERT_SCHEMA))
    finally:
        for query in queries:
            query.stop()
    assert [(g["stream_id"], g["stall_start"], g["alert_at"], g["cleared_at"]) for g in got] == \
        [("s", 2_000_000, 7_000_000, None)]
