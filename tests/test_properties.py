"""Whole-table laws: nothing lost between accepted and rejected, counts never negative, and
results that do not depend on how the input is partitioned."""

import pytest

from tests.helpers import rows
from vidpulse.operators import chat as ch
from vidpulse.operators import frames as fr
from vidpulse.operators import metrics as mt
from vidpulse.operators import viewers as vw
from vidpulse.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf01", "odd_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


def _distinct(df):
    return df.select("partition", "offset").distinct().count()


def test_accepted_plus_rejected_is_input(spark, tables):
    video = read_table(spark, tables, "video_records")
    assert fr.ingest_frames(video).count() + fr.video_rejects(video).count() == _distinct(video)
    metrics = read_table(spark, tables, "metric_records")
    assert mt.validated_metrics(metrics).count() == _distinct(metrics)
    chat = read_table(spark, tables, "chat_records")
    v = ch.validated_chat(chat)
    assert v.count() == _distinct(chat)
    assert ch.chat_rows(v).count() + ch.chat_rejects(v).count() == _distinct(chat)


def test_viewer_counts_never_negative(spark, tables):
    events = read_table(spark, tables, "viewer_events")
    assert vw.viewer_count_timeline(events).filter("viewer_count < 0").count() == 0
    # A join and a disconnect at one instant make an empty membership, so a peak may be 0.
    assert vw.peak_concurrent_viewers(vw.viewer_presence(events)).filter("peak_viewers < 0").count() == 0


def test_results_do_not_depend_on_partitioning(spark, tables):
    video = read_table(spark, tables, "video_records")
    events = read_table(spark, tables, "viewer_events")
    a = rows(fr.stream_stalls(fr.ingest_frames(video)))
    b = rows(fr.stream_stalls(fr.ingest_frames(video.repartition(7, "offset"))))
    assert sorted(map(lambda r: tuple(sorted(r.items())), a)) == sorted(map(lambda r: tuple(sorted(r.items())), b))
    c = rows(vw.viewer_count_timeline(events))
    d = rows(vw.viewer_count_timeline(events.repartition(5)))
    assert sorted(map(lambda r: tuple(sorted(r.items())), c)) == sorted(map(lambda r: tuple(sorted(r.items())), d))
