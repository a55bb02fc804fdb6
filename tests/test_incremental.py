"""Stored tables: backfill resumes, late rows rewrite only their days, outbox sends once."""

import datetime as dt
import os

from pyspark.sql import functions as F

from feedlens.plans import rollup
from feedlens.sources.schemas import FEED_SCHEMA
from feedlens.sources.sinks import append_outbox, read_outbox
from tests.compare import assert_same, duck, rows_of_spark
from tests.tables import feed_row, message_row, write_tables


def _rows():
    feed, messages = [], []
    for d in range(1, 6):
        day = f"2025-12-0{d}"
        feed += [feed_row(u, f"{day} 0{u}:10:00", "view" if u % 2 else "like", os="iOS" if u % 3 else "Android", age=20 + u)
                 for u in range(1, 6)]
        messages += [message_row(u, u + 1, f"{day} 0{u}:20:00", os="iOS") for u in range(1, 4)]
    return feed, messages


def _files(path):
    out = {}
    for root, _, names in os.walk(path):
        for n in names:
            if n.endswith(".parquet"):
                full = os.path.join(root, n)
                out[full] = os.stat(full).st_mtime_ns
    return out


def test_backfill_resumes_and_reruns_unchanged(spark, tmp_path):
    feed, messages = _rows()
    tables = write_tables(spark, str(tmp_path / "t"), feed, messages)
    path = str(tmp_path / "rollup")
    part = rollup.daily_rollup_backfill(spark, tables, dt.date(2025, 12, 1), dt.date(2025, 12, 2), path, days_per_job=1)
    assert part.select("event_date").distinct().count() == 2
    full = rollup.daily_rollup_backfill(spark, tables, dt.date(2025, 12, 1), dt.date(2025, 12, 5), path, days_per_job=2)
    before = _files(path)
    again = rollup.daily_rollup_backfill(spark, tables, dt.date(2025, 12, 1), dt.date(2025, 12, 5), path)
    assert _files(path) == before
    fresh = rollup.daily_rollup_backfill(spark, tables, dt.date(2025, 12, 1), dt.date(2025, 12, 5), str(tmp_path / "other"))
    key = ["event_date", "dimension", "dimension_value"]
    assert sorted(map(tuple, full.orderBy(*key).collect())) == sorted(map(tuple, fresh.orderBy(*key).collect()))
    assert again.count() == full.count()


def test_daily_rollup_from_profile_snapshots(spark, tmp_path):
    feed, messages = _rows()
    feed += [feed_row(2, "2025-12-04 09:00:00", "view", age=70), feed_row(8, "2025-12-05 09:00:00", "view", os="Android")]
    messages += [message_row(u, 1, f"2025-12-0{d} 12:00:00", os="Android") for u in (7, 8) for d in (2, 4)]
    tables, path, profiles = write_tables(spark, str(tmp_path / "t"), feed, messages), str(tmp_path / "rollup"), str(tmp_path / "profiles")
    for day in (dt.date(2025, 12, 2), dt.date(2025, 12, 4), dt.date(2025, 12, 4), dt.date(2025, 12, 5)):
        from_snapshot = rollup.daily_dimension_rollup(spark, tables, day, path, profiles)
        from_history = rollup.daily_dimension_rollup(spark, tables, day)
        assert rows_of_spark(from_snapshot) == rows_of_spark(from_history)


def test_late_rows_rewrite_only_their_days(spark, tmp_path):
    feed, messages = _rows()
    tables = str(tmp_path / "t")
    path, state = str(tmp_path / "rollup"), str(tmp_path / "state")
    write_tables(spark, tables, feed[:-2], messages)
    rollup.rollup_late_data_merge(spark, tables, path, state)
    before = _files(path)
    rollup.rollup_late_data_merge(spark, tables, path, state)
    assert _files(path) == before
    write_tables(spark, tables, feed, messages)
    merged = rollup.rollup_late_data_merge(spark, tables, path, state)
    after = _files(path)
    changed = {os.path.basename(os.path.dirname(f)) for f in set(after) | set(before) if after.get(f) != before.get(f)}
    assert changed == {"event_date=2025-12-05"}
    assert_same(merged, duck(tables), rollup.ROLLUP_LATE_DATA_MERGE_SQL)


def test_late_rows_for_old_days_reach_the_profile_snapshot(spark, tmp_path):
    feed = [feed_row(1, "2025-12-01 10:00", "view", os="iOS")]
    messages = [message_row(2, 1, "2025-12-02 09:00", os="iOS"), message_row(3, 3, "2025-12-02 09:00", os="iOS")]
    tables, profiles = write_tables(spark, str(tmp_path / "t"), feed, messages), str(tmp_path / "profiles")
    rollup.daily_dimension_rollup(spark, tables, dt.date(2025, 12, 1), str(tmp_path / "rollup"), profiles)
    late = [feed_row(3, "2025-12-01 08:00", "view", os="Android"), feed_row(1, "2025-11-01 08:00", "view", os="Android")]
    spark.createDataFrame(late, FEED_SCHEMA).coalesce(1).write.mode("append").parquet(f"{tables}/feed_actions.parquet")
    for _ in range(2):  # the second run finds no new files
        from_snapshot = rollup.daily_dimension_rollup(spark, tables, dt.date(2025, 12, 2), str(tmp_path / "rollup"), profiles)
        from_history = rollup.daily_dimension_rollup(spark, tables, dt.date(2025, 12, 2))
        assert sorted(map(str, from_snapshot.collect())) == sorted(map(str, from_history.collect()))
    by_os = {r.dimension_value: r.messages_sent for r in from_snapshot.where("dimension = 'os'").collect()}
    assert by_os["Android"] == 1


def test_profile_change_rewrites_the_users_days(spark, tmp_path):
    feed, messages = _rows()
    tables = str(tmp_path / "t")
    path, state = str(tmp_path / "rollup"), str(tmp_path / "state")
    write_tables(spark, tables, feed, messages)
    rollup.rollup_late_data_merge(spark, tables, path, state)
    before = _files(path)
    write_tables(spark, tables, feed + [feed_row(5, "2025-12-05 23:00:00", "view", os="iOS", age=99)], messages)
    merged = rollup.rollup_late_data_merge(spark, tables, path, state)
    changed = {os.path.basename(os.path.dirname(f)) for f in set(_files(path)) ^ set(before)}
    assert len(changed) == 5
    assert_same(merged, duck(tables), rollup.ROLLUP_LATE_DATA_MERGE_SQL)


def test_slot_history_updates_buckets_in_place(spark, tmp_path):
    feed, messages = _rows()
    tables = str(tmp_path / "t")
    path, state = str(tmp_path / "slots"), str(tmp_path / "state")
    write_tables(spark, tables, feed, messages)
    first = rollup.slot_history_upsert(spark, tables, path, state).count()
    write_tables(spark, tables, feed + [feed_row(9, "2025-12-03 01:12:00", "view", os="iOS")], messages)
    out = rollup.slot_history_upsert(spark, tables, path, state)
    assert out.count() == first
    assert out.groupBy("source", "os", "bucket").count().where("count > 1").count() == 0
    assert_same(out, duck(tables), rollup.SLOT_HISTORY_UPSERT_SQL)


def test_outbox_sends_each_key_once(spark, tmp_path):
    path = str(tmp_path / "outbox")
    msgs = spark.createDataFrame([("k1", "alert", "p", "a"), ("k2", "alert", "p", "b"), ("k1", "alert", "p", "a")],
                                 "message_key string, kind string, period string, text string")
    append_outbox(spark, msgs, path)
    append_outbox(spark, msgs, path)
    assert read_outbox(spark, path).count() == 2
    assert read_outbox(spark, path).where(F.col("message_key") == "k1").count() == 1


def test_slot_history_reads_only_added_files(spark, tmp_path):
    from feedlens.sources.schemas import FEED_SCHEMA

    feed, messages = _rows()
    tables = str(tmp_path / "t")
    path, state = str(tmp_path / "slots"), str(tmp_path / "state")
    write_tables(spark, tables, feed, messages)
    rollup.slot_history_upsert(spark, tables, path, state)
    before, fingerprints = _files(path), _files(state)
    # A new file arrives with a late row for 2025-12-03 and a row for a new day.
    added = [feed_row(9, "2025-12-03 01:12:00", "view", os="iOS"), feed_row(9, "2025-12-07 08:00:00", "like", os="iOS")]
    spark.createDataFrame(added, FEED_SCHEMA).coalesce(1).write.mode("append").parquet(f"{tables}/feed_actions.parquet")
    out = rollup.slot_history_upsert(spark, tables, path, state)
    assert_same(out, duck(tables), rollup.SLOT_HISTORY_UPSERT_SQL)
    after = _files(path)
    kept = {p for p in before if "day=2025-12-03" not in p}
    assert all(after.get(p) == before[p] for p in kept)
    assert not any(p in after for p in before if "day=2025-12-03" in p)
    assert any("day=2025-12-07" in p for p in after)
    # The days came from the added file alone: the content fingerprints were not recomputed.
    assert _files(state) == fingerprints
    again = rollup.slot_history_upsert(spark, tables, path, state)
    assert _files(path) == after
    assert again.count() == out.count()


def _append_rows(spark, tables, feed=(), messages=()):
    from feedlens.sources.schemas import FEED_SCHEMA, MESSAGE_SCHEMA

    if feed:
        spark.createDataFrame(list(feed), FEED_SCHEMA).coalesce(1).write.mode("append").parquet(f"{tables}/feed_actions.parquet")
    if messages:
        spark.createDataFrame(list(messages), MESSAGE_SCHEMA).coalesce(1).write.mode("append").parquet(
            f"{tables}/message_actions.parquet"
        )


def _day_files(files, day):
    return {p: t for p, t in files.items() if f"event_date={day}" in p}


def test_merge_from_added_files_rewrites_touched_and_profile_days(spark, tmp_path):
    feed, messages = _rows()
    # Invented receiver-only user 77: gets messages on 2025-12-01 and 2025-12-02, never acts yet.
    messages += [message_row(1, 77, "2025-12-01 07:00:00", os="iOS"), message_row(2, 77, "2025-12-02 07:00:00", os="iOS")]
    tables = str(tmp_path / "t")
    path, state = str(tmp_path / "rollup"), str(tmp_path / "state")
    write_tables(spark, tables, feed, messages)
    rollup.rollup_late_data_merge(spark, tables, path, state)
    fingerprints = _files(state)
    before = _files(path)

    # Added file 1: a late row on 2025-12-03 only, same profile tuple as user 1 already has.
    _append_rows(spark, tables, feed=[feed_row(1, "2025-12-03 22:00:00", "view", os="iOS", age=21)])
    out = rollup.rollup_late_data_merge(spark, tables, path, state)
    assert_same(out, duck(tables), rollup.ROLLUP_LATE_DATA_MERGE_SQL)
    after = _files(path)
    for day in ["2025-12-01", "2025-12-02", "2025-12-04", "2025-12-05"]:
        assert _day_files(after, day) == _day_files(before, day)
    assert _day_files(after, "2025-12-03") != _day_files(before, "2025-12-03")
    assert _files(state) == fingerprints

    # Added file 2: user 4 shows a new age on 2025-12-06 (a new day), so every day of user 4 changes;
    # user 77 appears in the feed, so the days it only received messages change too.
    before = after
    _append_rows(spark, tables, feed=[feed_row(4, "2025-12-06 10:00:00", "view", os="iOS", age=60),
                                      feed_row(77, "2025-12-06 11:00:00", "like", os="Android")])
    out = rollup.rollup_late_data_merge(spark, tables, path, state)
    assert_same(out, duck(tables), rollup.ROLLUP_LATE_DATA_MERGE_SQL)
    after = _files(path)
    for day in ["2025-12-01", "2025-12-02", "2025-12-03", "2025-12-04", "2025-12-05"]:
        assert _day_files(after, day) != _day_files(before, day)
    assert _day_files(after, "2025-12-06")

    # No added files: nothing is written.
    again = rollup.rollup_late_data_merge(spark, tables, path, state)
    assert _files(path) == after
    assert_same(again, duck(tables), rollup.ROLLUP_LATE_DATA_MERGE_SQL)


def test_merge_keeps_days_of_users_whose_profiles_did_not_change(spark, tmp_path):
    feed, messages = _rows()
    tables = str(tmp_path / "t")
    path, state = str(tmp_path / "rollup"), str(tmp_path / "state")
    write_tables(spark, tables, feed, messages)
    rollup.rollup_late_data_merge(spark, tables, path, state)
    before = _files(path)
    # User 2 sends a message on 2025-12-02 with its known feed tuple; its profile stays the same.
    _append_rows(spark, tables, messages=[message_row(2, 5, "2025-12-02 09:00:00", os="Android", age=22)])
    out = rollup.rollup_late_data_merge(spark, tables, path, state)
    assert_same(out, duck(tables), rollup.ROLLUP_LATE_DATA_MERGE_SQL)
    after = _files(path)
    assert _day_files(after, "2025-12-02") != _day_files(before, "2025-12-02")
    for day in ["2025-12-01", "2025-12-03", "2025-12-04", "2025-12-05"]:
        assert _day_files(after, day) == _day_files(before, day)


def test_withdrawn_files_leave_nothing_behind(spark, tmp_path):
    """Invented rows: a second file brings a late row and a new day, and is then withdrawn."""
    import shutil

    from feedlens.plans import rollup
    from tests.tables import feed_row, message_row, write_tables

    first = [feed_row(u, f"2025-12-{d:02d} 10:00:00", "view") for d in (1, 2) for u in (1, 2)]
    more = [feed_row(1, "2025-12-01 11:00:00", "like"), feed_row(3, "2025-12-03 09:00:00", "view")]
    old = write_tables(spark, str(tmp_path / "old"), first, [message_row(1, 2, "2025-12-01 10:10:00")])
    new = str(tmp_path / "tables")
    shutil.copytree(old, new)
    jobs = {"rollup": rollup.rollup_late_data_merge, "slots": rollup.slot_history_upsert}
    run = {name: lambda job=job, name=name: sorted(map(str, job(spark, new, str(tmp_path / name)).collect())) for name, job in jobs.items()}
    before = {name: again() for name, again in run.items()}
    kept = {p.name for p in (tmp_path / "tables" / "feed_actions.parquet").iterdir()}
    spark.createDataFrame(more, FEED_SCHEMA).coalesce(1).write.mode("append").parquet(f"{new}/feed_actions.parquet")
    for name, again in run.items():
        assert len(again()) > len(before[name])
    for path in (tmp_path / "tables" / "feed_actions.parquet").iterdir():
        if path.name not in kept:
            path.unlink()
    for name, again in run.items():
        assert again() == before[name]
        assert again() == before[name]
