"""Stored tables: the daily dimension rollup (daily run, backfill, late-data merge) and slot history.

Every write replaces whole date partitions with dynamic partition overwrite, so reruns add no
rows and untouched days keep their files.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedlens.functions.columns import event_date
from feedlens.operators import activity as ops
from feedlens.operators import kpis
from feedlens.plans import incremental
from feedlens.plans.defaults import FIRST_LOG_DAY, REPORT_DAY
from feedlens.session import ensure_checkpoint_dir, fresh_dir
from feedlens.sources.manifest import list_files, new_files, read_manifest, save_manifest
from feedlens.sources.schemas import FEED_SCHEMA, MESSAGE_SCHEMA, PROFILE_SNAPSHOT_SCHEMA, ROLLUP_SCHEMA, SLOT_HISTORY_SCHEMA
from feedlens.sources.sinks import read_if_exists, write_partitions
from feedlens.sources.tables import feed_actions, message_actions
from feedlens.sources.tables import table_path as input_path

ROLLUP_COLUMNS = ["event_date", "dimension", "dimension_value", *ops.COUNTERS]


def read_rollup(spark: SparkSession, table_path: str) -> DataFrame:
    """The rollup table in its column order (empty if nothing was written).

    A day whose rows were all withdrawn holds one row without a dimension, which is left out.
    """
    table = read_if_exists(spark, table_path, ROLLUP_SCHEMA)
    if table is None:
        table = spark.createDataFrame([], ROLLUP_SCHEMA)
    return table.select(*ROLLUP_COLUMNS).where(F.col("dimension").isNotNull())


def written_days(spark: SparkSession, table_path: str) -> set[dt.date]:
    """Days that already have a partition (one row per day, so the set is bounded)."""
    return {r.event_date for r in read_rollup(spark, table_path).select("event_date").distinct().collect()}


def write_withdrawn(spark: SparkSession, path: str, schema: StructType, day_column: str, days: set[dt.date]) -> None:
    """Replaces the partitions of days that no longer have any rows by one row of nulls each."""
    if days:
        rows = spark.createDataFrame([(d,) for d in sorted(days)], f"{day_column} date")
        nulls = [F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields if f.name != day_column]
        write_partitions(rows.select(*nulls, day_column), path, day_column)


def _rollup_of_days(feed: DataFrame, messages: DataFrame, profiles: DataFrame, days: list[dt.date]) -> DataFrame:
    return ops.daily_rollup(incremental.on_days(feed, days), incremental.on_days(messages, days), profiles)


def profiles_from_snapshot(spark: SparkSession, tables_dir: str, path: str) -> DataFrame:
    """Profile tuples of all rows, read from the last snapshot and the log files added since.

    New rows are found by their files, not by their dates, so rows that arrive late for an old day count too. The
    first run, or one after the logs were rewritten, reads all history. The file list names the snapshot it belongs
    to and is saved last: after a stop before that, the next run starts from the snapshot before.
    """
    files = {name: list_files(spark, input_path(tables_dir, name)) for name in ("feed_actions", "message_actions")}
    recorded = read_manifest(spark, f"{path}_files") or {}
    added = {name: new_files(recorded[name], entries) if name in recorded else None for name, entries in files.items()}
    stored = spark.read.schema(PROFILE_SNAPSHOT_SCHEMA)
    if None in added.values():
        state = incremental.profile_state(feed_actions(spark, tables_dir), message_actions(spark, tables_dir))
    else:
        state = stored.parquet(f"{path}/{next(iter(recorded['_state']))}")
        if not any(added.values()):
            return state.select(*incremental.PROFILE_KEY)
        state, _ = incremental.merge_profiles(
            state, _read_added(spark, added["feed_actions"], FEED_SCHEMA), _read_added(spark, added["message_actions"], MESSAGE_SCHEMA)
        )
    version = f"version={uuid.uuid4().hex}"
    state.write.parquet(f"{path}/{version}")
    save_manifest(spark, {**files, "_state": [(version, 0, 0)]}, f"{path}_files")
    return stored.parquet(f"{path}/{version}").select(*incremental.PROFILE_KEY)


def daily_dimension_rollup(
    spark: SparkSession, tables_dir: str, report_date: dt.date = REPORT_DAY, table_path: str | None = None,
    profiles_path: str | None = None,
) -> DataFrame:
    """The daily job: rollup of ``report_date`` written as that day's partition, then read back.

    With ``profiles_path``, a table of profile snapshots, a run reads profiles only from the log files added since the last one.
    Without it, profiles come from all history.
    """
    feed, messages = feed_actions(spark, tables_dir), message_actions(spark, tables_dir)
    if profiles_path:
        profiles = profiles_from_snapshot(spark, tables_dir, profiles_path.rstrip("/"))
    else:
        profiles = ops.user_profiles(feed, messages)
    path = table_path or fresh_dir(spark, "dimension-rollup")
    write_partitions(_rollup_of_days(feed, messages, profiles, [report_date]), path)
    return read_rollup(spark, path).where(F.col("event_date") == F.lit(report_date))


def _days(first: dt.date, last: dt.date) -> list[dt.date]:
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]


def daily_rollup_backfill(
    spark: SparkSession, tables_dir: str, first_day: dt.date = FIRST_LOG_DAY, last_day: dt.date = REPORT_DAY,
    table_path: str | None = None, days_per_job: int = 28,
) -> DataFrame:
    """Writes the rollup of every day of [first_day, last_day] not yet in the table, a few days per job.

    Profiles are computed once and checkpointed for all jobs. A stop loses at most the running
    job; a restart lists the written partitions and continues with the rest. Each day's rows
    depend only on that day's events and all-history profiles.
    """
    path = table_path or fresh_dir(spark, "dimension-rollup")
    done = written_days(spark, path)
    todo = [d for d in _days(first_day, last_day) if d not in done]
    if todo:
        ensure_checkpoint_dir(spark)
        feed, messages = feed_actions(spark, tables_dir), message_actions(spark, tables_dir)
        profiles = ops.user_profiles(feed, messages).checkpoint(eager=True)
        for i in range(0, len(todo), days_per_job):
            write_partitions(_rollup_of_days(feed, messages, profiles, todo[i : i + days_per_job]), path)
    return read_rollup(spark, path).where(F.col("event_date").between(F.lit(first_day), F.lit(last_day)))


def rollup_fingerprints(feed: DataFrame, messages: DataFrame, profiles: DataFrame, active: DataFrame | None = None) -> DataFrame:
    """Per-day fingerprint of everything a rollup day depends on: its rows and its users' profiles.

    ``active`` is the distinct (user_id, event_date) of the logs, if already at hand.
    """
    if active is None:
        active = incremental.activity_pairs(feed, messages)
    return incremental.combine(
        [
            incremental.rows_fingerprint(feed, "feed_fp"),
            incremental.rows_fingerprint(messages, "messages_fp"),
            incremental.profile_fingerprint(active.select("event_date", "user_id"), profiles),
        ]
    )


def _read_added(spark: SparkSession, paths: list[str], schema) -> DataFrame:
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def _merge_from_added_files(
    spark: SparkSession, files: dict, state: str
) -> tuple[list[dt.date], DataFrame | None, DataFrame | None] | None:
    """Days to rewrite, the new profile state and the added activity pairs, from added files only.

    Returns None when there is no consistent stored state or an old file changed; the caller
    then compares content fingerprints of the whole logs. With no added files, nothing changes.
    """
    recorded = read_manifest(spark, f"{state}_files")
    stored = read_if_exists(spark, f"{state}_profiles")
    index = read_if_exists(spark, f"{state}_activity")
    version = next(iter((recorded or {}).get("_state", {})), None)
    if version is None or stored is None or index is None:
        return None
    lo, hi = stored.agg(F.min("version"), F.max("version")).first()
    if not (lo == hi == version):
        return None
    added = {}
    for name in ("feed_actions", "message_actions"):
        added[name] = new_files(recorded.get(name, {}), files[name])
        if added[name] is None:
            return None
    if not any(added.values()):
        return [], None, None
    new_feed = _read_added(spark, added["feed_actions"], FEED_SCHEMA)
    new_messages = _read_added(spark, added["message_actions"], MESSAGE_SCHEMA)
    merged, changed = incremental.merge_profiles(stored.drop("version"), new_feed, new_messages)
    # The merged state replaces the table it was read from, so it is saved first.
    merged = merged.checkpoint(eager=True)
    pairs = incremental.activity_pairs(new_feed, new_messages).checkpoint(eager=True)
    days = {r.event_date for r in pairs.select("event_date").distinct().collect()}
    profile_days = index.select("user_id", "event_date").unionByName(pairs).join(changed, "user_id", "left_semi")
    days |= {r.event_date for r in profile_days.select("event_date").distinct().collect()}
    return sorted(d for d in days if d is not None), merged, pairs


def rollup_late_data_merge(
    spark: SparkSession, tables_dir: str, table_path: str | None = None, state_path: str | None = None,
    days_per_job: int = 31,
) -> DataFrame:
    """Rewrites only the rollup days whose rows or whose users' profiles changed since the last run.

    When the logs only gained files since the last run, just those files are read. Their days
    are rewritten, along with every day on which a user whose profile tuples changed was active.
    The state for this is a profile snapshot and a (user, day) activity index. Otherwise (first
    run, rewritten logs, or state left inconsistent by a stop), per-day fingerprints of the whole
    logs and of each day's users' profiles decide, and the state is rebuilt. A rerun without new
    rows writes nothing.
    """
    root = fresh_dir(spark, "rollup-merge") if table_path is None else None
    path = table_path or f"{root}/rollup"
    state = (state_path or (f"{root}/fingerprints" if root else f"{path.rstrip('/')}_fingerprints")).rstrip("/")
    files = {name: list_files(spark, input_path(tables_dir, name)) for name in ("feed_actions", "message_actions")}
    feed, messages = feed_actions(spark, tables_dir), message_actions(spark, tables_dir)
    ensure_checkpoint_dir(spark)
    snapshot = None
    fast = _merge_from_added_files(spark, files, state)
    if fast is None:
        profile_state = incremental.profile_state(feed, messages).checkpoint(eager=True)
        profiles = profile_state.select(*incremental.PROFILE_KEY)
        pairs, index_mode = incremental.activity_pairs(feed, messages).checkpoint(eager=True), "overwrite"
        snapshot, days = incremental.changed_days(spark, rollup_fingerprints(feed, messages, profiles, pairs), state)
    else:
        days, profile_state, pairs = fast
        if profile_state is None:
            return read_rollup(spark, path)
        profiles, index_mode = profile_state.select(*incremental.PROFILE_KEY), "append"
    for i in range(0, len(days), days_per_job):
        write_partitions(_rollup_of_days(feed, messages, profiles, days[i : i + days_per_job]), path)
    if snapshot is None:
        incremental.mark_outdated(spark, state, days)
    else:
        present = {r.event_date for r in snapshot.select("event_date").collect()}
        write_withdrawn(spark, path, ROLLUP_SCHEMA, "event_date", written_days(spark, path) - present)
        incremental.save_fingerprints(snapshot, state)
    # The state is written after the rollup and the manifest last, so a stop anywhere in between
    # leaves a version mismatch or old manifest, and the next run redoes the work.
    version = uuid.uuid4().hex
    profile_state.withColumn("version", F.lit(version)).write.mode("overwrite").parquet(f"{state}_profiles")
    pairs.write.mode(index_mode).parquet(f"{state}_activity")
    save_manifest(spark, {**files, "_state": [(version, 0, 0)]}, f"{state}_files")
    return read_rollup(spark, path)


SLOT_HISTORY_COLUMNS = ["source", "os", "bucket", "active_users", "likes", "views", "messages"]


def _days_of(events: DataFrame) -> set[dt.date]:
    """Calendar days with rows (one per day, so collecting them is bounded)."""
    return {r.event_date for r in events.select(event_date("time").alias("event_date")).distinct().collect()}


def _days_from_new_files(spark: SparkSession, files: dict, manifest_path: str) -> list[dt.date] | None:
    """Days with rows in files added since the last run, or None if the logs were rewritten.

    Only the added files are read. None (rewritten, or no record yet) sends the caller to the
    content fingerprints.
    """
    recorded = read_manifest(spark, manifest_path)
    if recorded is None:
        return None
    schemas = {"feed_actions": FEED_SCHEMA, "message_actions": MESSAGE_SCHEMA}
    days: set[dt.date] = set()
    for name, current in files.items():
        added = new_files(recorded.get(name, {}), current)
        if added is None:
            return None
        if added:
            days |= _days_of(spark.read.schema(schemas[name]).parquet(*added))
    return sorted(d for d in days if d is not None)


def _read_slots(spark: SparkSession, path: str) -> DataFrame:
    """The stored slots; a day whose rows were all withdrawn holds one row without a source, which is left out."""
    table = read_if_exists(spark, path, SLOT_HISTORY_SCHEMA)
    if table is None:
        table = spark.createDataFrame([], SLOT_HISTORY_SCHEMA)
    return table.select(*SLOT_HISTORY_COLUMNS).where(F.col("source").isNotNull())


def slot_history_upsert(
    spark: SparkSession, tables_dir: str, table_path: str | None = None, state_path: str | None = None
) -> DataFrame:
    """Keeps a table of slot metrics per source, OS and 15-minute bucket current with late rows.

    Days whose feed or message rows changed are recomputed and their partitions replaced, so a
    late row updates its bucket instead of adding a second row. A slot day depends on that day's
    rows only, so when the logs only gained files since the last run, the changed days are read
    from the new files alone; otherwise per-day content fingerprints of the whole logs decide.
    """
    root = fresh_dir(spark, "slot-history") if table_path is None else None
    path = table_path or f"{root}/slots"
    state = state_path or (f"{root}/fingerprints" if root else f"{path.rstrip('/')}_fingerprints")
    state = state.rstrip("/")
    manifest_path = f"{state}_files"
    files = {name: list_files(spark, input_path(tables_dir, name)) for name in ("feed_actions", "message_actions")}
    feed, messages = feed_actions(spark, tables_dir), message_actions(spark, tables_dir)
    snapshot = None
    days = _days_from_new_files(spark, files, manifest_path)
    if days is None:
        current = incremental.combine(
            [incremental.rows_fingerprint(feed, "feed_fp"), incremental.rows_fingerprint(messages, "messages_fp")]
        )
        snapshot, days = incremental.changed_days(spark, current, state)
    if days:
        f = kpis.feed_slot_metrics(incremental.on_days(feed, days)).select(
            F.lit("feed").alias("source"), "os", "bucket", "active_users", "likes", "views",
            F.lit(None).cast("long").alias("messages"),
        )
        m = kpis.message_slot_metrics(incremental.on_days(messages, days)).select(
            F.lit("messenger").alias("source"), "os", "bucket", "active_users",
            F.lit(None).cast("long").alias("likes"), F.lit(None).cast("long").alias("views"), "messages",
        )
        write_partitions(f.unionByName(m).withColumn("day", F.to_date("bucket")), path, "day")
    if snapshot is None:
        incremental.mark_outdated(spark, state, days)
    else:
        present = {r.event_date for r in snapshot.select("event_date").collect()}
        stored = _read_slots(spark, path).select(F.to_date("bucket").alias("day")).distinct().collect()
        write_withdrawn(spark, path, SLOT_HISTORY_SCHEMA, "day", {r.day for r in stored} - present)
        incremental.save_fingerprints(snapshot, state)
    # Recorded after the write: a stop in between only makes the next run redo the same days.
    save_manifest(spark, files, manifest_path)
    return _read_slots(spark, path)


# Reference SQL (DuckDB) for the stored tables at the default parameters.
_ROLLUP = """
WITH fd AS (SELECT CAST(time AS DATE) AS event_date, user_id, count(*) FILTER (WHERE action = 'view') AS views,
                   count(*) FILTER (WHERE action = 'like') AS likes
            FROM feed_actions WHERE {where} GROUP BY 1, 2),
md AS (SELECT CAST(time AS DATE) AS event_date, user_id, receiver_id FROM message_actions WHERE {where}),
s AS (SELECT event_date, user_id, count(DISTINCT receiver_id) AS users_sent, count(*) AS messages_sent FROM md GROUP BY 1, 2),
r AS (SELECT event_date, receiver_id AS user_id, count(DISTINCT user_id) AS users_received, count(*) AS messages_received
      FROM md GROUP BY 1, 2),
ids AS (SELECT event_date, user_id FROM fd UNION SELECT event_date, user_id FROM s UNION SELECT event_date, user_id FROM r),
p AS (SELECT DISTINCT user_id, gender, age, os FROM feed_actions
      UNION ALL
      SELECT DISTINCT user_id, gender, age, os FROM message_actions
      WHERE user_id NOT IN (SELECT user_id FROM feed_actions WHERE user_id IS NOT NULL)),
a AS (SELECT ids.event_date, p.gender, p.age, p.os, coalesce(fd.views, 0) AS views, coalesce(fd.likes, 0) AS likes,
             coalesce(r.messages_received, 0) AS messages_received, coalesce(s.messages_sent, 0) AS messages_sent,
             coalesce(r.users_received, 0) AS users_received, coalesce(s.users_sent, 0) AS users_sent
      FROM ids LEFT JOIN fd USING (event_date, user_id) LEFT JOIN s USING (event_date, user_id)
      LEFT JOIN r USING (event_date, user_id) LEFT JOIN p ON p.user_id = ids.user_id),
t AS (SELECT event_date, 'gender' AS dimension, coalesce(CAST(gender AS VARCHAR), 'unknown') AS dimension_value, * EXCLUDE (event_date, gender, age, os) FROM a
      UNION ALL SELECT event_date, 'age', coalesce(CAST(age AS VARCHAR), 'unknown'), * EXCLUDE (event_date, gender, age, os) FROM a
      UNION ALL SELECT event_date, 'os', coalesce(os, 'unknown'), * EXCLUDE (event_date, gender, age, os) FROM a)
SELECT event_date, dimension, dimension_value, CAST(sum(views) AS BIGINT) AS views, CAST(sum(likes) AS BIGINT) AS likes,
       CAST(sum(messages_received) AS BIGINT) AS messages_received, CAST(sum(messages_sent) AS BIGINT) AS messages_sent,
       CAST(sum(users_received) AS BIGINT) AS users_received, CAST(sum(users_sent) AS BIGINT) AS users_sent
FROM t GROUP BY 1, 2, 3
"""

DAILY_DIMENSION_ROLLUP_SQL = _ROLLUP.format(where="CAST(time AS DATE) = DATE '2025-12-28'")
DAILY_ROLLUP_BACKFILL_SQL = _ROLLUP.format(where="CAST(time AS DATE) BETWEEN DATE '2025-10-06' AND DATE '2025-12-28'")
ROLLUP_LATE_DATA_MERGE_SQL = _ROLLUP.format(where="TRUE")

SLOT_HISTORY_UPSERT_SQL = """
SELECT 'feed' AS source, os, time_bucket(INTERVAL 15 MINUTE, time) AS bucket, count(DISTINCT user_id) AS active_users,
       count(*) FILTER (WHERE action = 'like') AS likes, count(*) FILTER (WHERE action = 'view') AS views,
       CAST(NULL AS BIGINT) AS messages
FROM feed_actions GROUP BY 1, 2, 3
UNION ALL
SELECT 'messenger', os, time_bucket(INTERVAL 15 MINUTE, time), count(DISTINCT user_id), NULL, NULL, count(*)
FROM message_actions GROUP BY 1, 2, 3
"""
