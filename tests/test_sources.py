"""A log folder is read in batches of a limited size."""

import pytest

from vidpulse.sources.tables import read_stream


@pytest.mark.parametrize("limit, batches", [({"bytes_per_trigger": 1}, 3), ({"files_per_trigger": 2}, 2), ({}, 1)])
def test_batches_of_limited_size(spark, tmp_path, limit, batches):
    log = str(tmp_path / "log")
    for seq in range(3):
        spark.range(1).selectExpr(f"{seq}L as seq", "'s' as sid").coalesce(1).write.mode("append").parquet(log)
    sizes = []
    query = (read_stream(spark, log, "viewer_events", **limit).writeStream.trigger(availableNow=True)
             .option("checkpointLocation", str(tmp_path / "state"))
             .foreachBatch(lambda rows, _: sizes.append(rows.count())).start())
    query.awaitTermination()
    assert len(sizes) == batches and sum(sizes) == 3
