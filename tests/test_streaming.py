"""Streams equal batch on closed buckets, and a restart from the checkpoint doubles nothing."""

from feedlens.plans import monitoring
from feedlens.streaming import slots
from tests.compare import assert_same, duck
from feedlens.plans.rollup import SLOT_HISTORY_UPSERT_SQL

STREAM_SQL = f"SELECT * FROM ({SLOT_HISTORY_UPSERT_SQL}) WHERE os IS NOT NULL"


def test_stream_equals_batch_and_restarts(spark, data_root, tmp_path):
    tables = f"{data_root}/sf0.001"
    root = str(tmp_path / "stream")
    first = slots.stream_slot_metrics(spark, tables, root)
    assert_same(first, duck(tables), STREAM_SQL)
    again = slots.stream_slot_metrics(spark, tables, root)
    assert_same(again, duck(tables), STREAM_SQL)


def test_stream_alerts_agree_with_batch_scoring(spark, data_root, tmp_path):
    tables = f"{data_root}/sf0.001"
    root = str(tmp_path / "alerts")
    scored = slots.stream_alert_scoring(spark, tables, root)
    batch = monitoring.iqr_alerts(spark, tables)
    joined = scored.alias("s").join(batch.alias("b"), ["os", "metric", "bucket"])
    assert joined.count() > 0
    differing = joined.where(
        "not (s.value <=> b.value and s.lower <=> b.lower and s.upper <=> b.upper and s.is_alert <=> b.is_alert)"
    )
    assert differing.count() == 0
    outbox = spark.read.parquet(f"{root}/outbox")
    n = outbox.count()
    slots.stream_alert_scoring(spark, tables, root)
    assert spark.read.parquet(f"{root}/outbox").count() == n
    assert outbox.groupBy("message_key").count().where("count > 1").count() == 0


def _append(spark, folder, feed=(), messages=()):
    from feedlens.sources.schemas import FEED_SCHEMA, MESSAGE_SCHEMA

    spark.createDataFrame(list(feed), FEED_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/feed_actions.parquet")
    spark.createDataFrame(list(messages), MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(
        f"{folder}/message_actions.parquet"
    )


def test_stream_resumes_with_new_files_and_late_rows(spark, tmp_path):
    from tests.tables import feed_row, message_row

    # Invented rows: two users over one morning, then a second load with newer and late rows.
    folder = str(tmp_path / "tables")
    first_feed = [feed_row(u, f"2025-12-01 {h:02d}:{m:02d}:00", a, os=os_)
                  for u, os_ in [(1, "iOS"), (2, "Android")] for h in (9, 10, 11) for m in (5, 20, 50)
                  for a in ("view", "like")]
    first_msgs = [message_row(1, 2, f"2025-12-01 {h:02d}:10:00") for h in (9, 10, 11)]
    _append(spark, folder, first_feed, first_msgs)
    root = str(tmp_path / "stream")
    slots.stream_slot_metrics(spark, folder, root)
    # Second load: new hours, plus rows inside the 1-hour allowance for buckets still open.
    later_feed = [feed_row(1, f"2025-12-01 {h:02d}:35:00", "view") for h in (12, 13)]
    late_feed = [feed_row(2, "2025-12-01 11:55:00", "like", os="Android"), feed_row(3, "2025-12-01 11:40:00", "view")]
    _append(spark, folder, later_feed + late_feed, [message_row(2, 1, "2025-12-01 12:40:00", os="Android")])
    resumed = slots.stream_slot_metrics(spark, folder, root)
    assert_same(resumed, duck(folder), STREAM_SQL)
    assert resumed.groupBy("source", "os", "bucket").count().where("count > 1").count() == 0


def test_stream_alerts_send_nothing_twice_across_loads(spark, tmp_path):
    from tests.tables import feed_row

    # Invented rows: fourteen days of one slot, then a spike in a second load.
    folder = str(tmp_path / "tables")
    base = [feed_row(1, f"2025-12-{d:02d} 06:05:00", "view") for d in range(1, 15)]
    _append(spark, folder, base)
    root = str(tmp_path / "alerts")
    slots.stream_alert_scoring(spark, folder, root)
    spike = [feed_row(u, "2025-12-15 06:05:00", "view") for u in range(1, 40)]
    _append(spark, folder, spike + [feed_row(1, "2025-12-15 09:00:00", "view")])
    scored = slots.stream_alert_scoring(spark, folder, root)
    outbox = spark.read.parquet(f"{root}/outbox")
    assert outbox.groupBy("message_key").count().where("count > 1").count() == 0
    spiked = scored.where("metric = 'views' AND bucket = TIMESTAMP_NTZ'2025-12-15 06:00:00'").collect()
    assert len(spiked) == 1 and spiked[0].value == 39.0 and spiked[0].is_alert is True
    n = outbox.count()
    slots.stream_alert_scoring(spark, folder, root)
    assert spark.read.parquet(f"{root}/outbox").count() == n


def test_each_log_has_its_own_watermark(spark, tmp_path):
    from tests.tables import feed_row, message_row

    # Invented rows: the feed is a day ahead when in-order messages of the day before arrive.
    folder, root = str(tmp_path / "tables"), str(tmp_path / "stream")
    _append(spark, folder, [feed_row(1, f"2025-12-{d} {h:02d}:05:00", "view") for d in ("09", "10") for h in range(24)])
    slots.stream_slot_metrics(spark, folder, root, close_at_end=False)
    _append(spark, folder, [], [message_row(u, 9, f"2025-12-09 {h:02d}:05:00") for u in (1, 2) for h in range(24)])
    rows = slots.stream_slot_metrics(spark, folder, root, close_at_end=False).where("source = 'messenger'").collect()
    assert len(rows) >= 22 and all(r.messages == r.active_users == 2 for r in rows)


def test_open_buckets_send_no_alert_and_bounds_stay_right_after_a_resume(spark, tmp_path):
    from tests.tables import feed_row

    # Invented rows: 14 days with 1 to 14 views in one slot, then a bucket that fills over two loads.
    folder, root = str(tmp_path / "tables"), str(tmp_path / "alerts")
    _append(spark, folder, [feed_row(u, f"2025-12-{d:02d} 06:05:00", "view") for d in range(1, 15) for u in range(1, d + 1)])
    _append(spark, folder, [feed_row(99, "2025-12-15 06:01:00", "view")])
    slots.stream_alert_scoring(spark, folder, root)
    assert spark.read.parquet(f"{root}/outbox").where("period = '2025-12-15 06:00:00'").count() == 0
    _append(spark, folder, [feed_row(u, "2025-12-15 06:05:00", "view") for u in range(1, 10)] + [feed_row(1, "2025-12-15 12:00:00", "view")])
    scored = slots.stream_alert_scoring(spark, folder, root)
    batch = monitoring.iqr_alerts(spark, folder)
    key = "metric = 'views' AND bucket = TIMESTAMP_NTZ'2025-12-15 06:00:00'"
    assert scored.where(key).collect() == batch.where(key).select(*scored.columns).collect() != []


def test_stream_alerts_read_only_the_days_they_compare_with(spark, tmp_path):
    from tests.tables import feed_row

    # Invented rows: two slots on a few days, then two weeks later.
    folder, root = str(tmp_path / "tables"), tmp_path / "alerts"
    _append(spark, folder, [feed_row(1, f"2025-12-{d:02d} {h:02d}:05:00", "view") for d in (1, 16, 17) for h in (6, 12)])
    slots.stream_alert_scoring(spark, folder, str(root))
    for file in (root / "history" / "day=2025-12-01").rglob("*.parquet"):
        file.write_text("no longer readable")  # damaged on purpose: a later run has no need of this day
    _append(spark, folder, [feed_row(1, f"2025-12-31 {h:02d}:05:00", "view") for h in (6, 12)])
    scored = slots.stream_alert_scoring(spark, folder, str(root))
    later = scored.where("metric = 'views' AND bucket = TIMESTAMP_NTZ'2025-12-31 06:00:00'").collect()
    assert [(r.value, r.lower, r.upper) for r in later] == [(1.0, 1.0, 1.0)]  # compared with 17 December


def test_only_users_of_open_buckets_are_kept_between_batches(spark, tmp_path):
    from tests.tables import feed_row

    # Invented rows: a morning, then a second load with a row too late to count and users seen before.
    folder, root = str(tmp_path / "tables"), tmp_path / "stream"
    _append(spark, folder, [feed_row(u, f"2025-12-01 {h:02d}:05:00", "view") for u in (1, 2) for h in range(6, 12)])
    slots.stream_slot_metrics(spark, folder, str(root), close_at_end=False)
    kept = spark.read.parquet(f"{root}/open-feed").select("time").distinct().collect()
    assert {r.time.hour for r in kept} == {10, 11}
    assert not (root / "checkpoint-feed" / "state").exists()
    late = feed_row(3, "2025-12-01 08:05:00", "view")
    _append(spark, folder, [late] + [feed_row(u, t, "like") for u in (2, 3) for t in ("2025-12-01 11:10:00", "2025-12-01 13:00:00")])
    rows = slots.stream_slot_metrics(spark, folder, str(root), close_at_end=False).orderBy("bucket").collect()
    assert [(r.bucket.hour, r.active_users, r.views, r.likes) for r in rows] == [(h, 2, 2, 0) for h in range(6, 11)] + [(11, 3, 2, 2)]


def test_a_bucket_closes_only_when_a_row_is_more_than_the_lateness_after_its_end(spark, tmp_path):
    from tests.tables import feed_row

    # Invented rows: the second load brings a row for the first bucket, exactly an hour after whose end the log stood.
    folder, root = str(tmp_path / "tables"), str(tmp_path / "stream")
    _append(spark, folder, [feed_row(1, "2025-12-01 06:05:00", "view"), feed_row(1, "2025-12-01 07:15:00", "view")])
    slots.stream_slot_metrics(spark, folder, root, close_at_end=False)
    _append(spark, folder, [feed_row(2, "2025-12-01 06:10:00", "view"), feed_row(1, "2025-12-01 07:15:01", "view")])
    rows = slots.stream_slot_metrics(spark, folder, root, close_at_end=False).collect()
    assert [(r.bucket.hour, r.active_users) for r in rows] == [(6, 2)]
