from vidpulse.operators import chat as ch
from vidpulse.operators import metrics as mt
from vidpulse.plans import jobs
from vidpulse.session import work_dir
from vidpulse.sources.tables import read_table


def test_merge_metrics_twice_changes_nothing(spark, sf01):
    target = work_dir(spark, "merged") + "/table"
    jobs.merge_metrics(spark, sf01, target)
    first = spark.read.parquet(target).count()
    jobs.merge_metrics(spark, sf01, target)
    assert spark.read.parquet(target).count() == first
    want = mt.metrics_upsert(mt.metric_rows(mt.validated_metrics(read_table(spark, sf01, "metric_records"))),
                             read_table(spark, sf01, "stream_metrics"))
    assert first == want.count()


def test_write_frames_twice_stores_each_record_once(spark, sf01):
    base = work_dir(spark, "frames")
    jobs.write_frames(spark, sf01, f"{base}/frames", f"{base}/quarantine")
    jobs.write_frames(spark, sf01, f"{base}/frames", f"{base}/quarantine")
    got = spark.read.parquet(f"{base}/frames")
    assert got.groupBy("partition", "offset").count().filter("count > 1").count() == 0
    assert got.count() == 1177


def test_publish_and_rewrite(spark, sf01):
    base = work_dir(spark, "publish")
    jobs.publish_interval_metrics(spark, sf01, f"{base}/metrics")
    jobs.publish_interval_metrics(spark, sf01, f"{base}/metrics")
    pub = spark.read.parquet(f"{base}/metrics")
    assert pub.groupBy("stream_id", "tick").count().filter("count > 1").count() == 0
    parsed = mt.parse_metrics(pub.selectExpr("0 AS partition", "monotonically_increasing_id() AS offset", "key",
                                             "value", "tick AS log_time"))
    assert parsed.filter("stream_id IS NULL OR interval_sec IS NULL").count() == 0
    jobs.rewrite_chat_table(spark, sf01, f"{base}/chat")
    assert spark.read.parquet(f"{base}/chat").count() == \
        ch.stored_messages_once(read_table(spark, sf01, "chat_messages")).count()


def test_print_batch_report(spark, sf01, capsys):
    jobs.print_batch_report(spark, sf01)
    out = capsys.readouterr().out
    assert "stream_metrics rows: 404" in out and "overall_avg_fps" in out and "hourly_avg_fps" in out


def test_batch_report_is_written_whole(spark, sf01):
    base = work_dir(spark, "report")
    jobs.print_batch_report(spark, sf01, rows=1, target=base)
    stored = read_table(spark, sf01, "stream_metrics")
    assert spark.read.parquet(f"{base}/streams").count() == mt.stream_summary(stored).count() > 1
    assert spark.read.parquet(f"{base}/hours").count() == mt.hourly_summary(stored).count() > 1


def test_write_presence_twice_and_published_chat_validates(spark, sf01):
    from pyspark.sql import functions as F

    base = work_dir(spark, "jobs-more")
    jobs.write_presence(spark, sf01, f"{base}/presence")
    jobs.write_presence(spark, sf01, f"{base}/presence")
    stored = spark.read.parquet(f"{base}/presence")
    assert stored.groupBy("stream_id", "sid", "join_seq").count().filter("count > 1").count() == 0
    jobs.publish_chat_submissions(spark, sf01, f"{base}/chat")
    published = spark.read.parquet(f"{base}/chat").select(
        F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"), "key", "value",
        F.current_timestamp().alias("log_time"))
    v = ch.validated_chat(published)
    assert v.filter("reject_reason IS NOT NULL").count() == 0
    assert v.count() == ch.chat_submit(read_table(spark, sf01, "chat_submissions")).count()
