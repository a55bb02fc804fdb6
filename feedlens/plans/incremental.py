"""Change detection for incremental rewrites: per-day fingerprints of the input.

A day's fingerprint is the row count and the sum of 64-bit row hashes (as an exact decimal, so
repeated rows count and nothing overflows), optionally with a digest of the profiles of the
users active that day. Comparing it with the stored fingerprints of the previous run names the
days whose output must be rewritten; everything else keeps its files.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.functions.columns import event_date
from feedlens.session import ensure_checkpoint_dir
from feedlens.sources.sinks import read_if_exists

FINGERPRINT_SCHEMA = T.StructType(
    [T.StructField("event_date", T.DateType()), T.StructField("fingerprint", T.StringType())]
)


def _row_hash(df: DataFrame) -> Column:
    return F.xxhash64(*[F.col(c) for c in df.columns]).cast("decimal(38,0)")


def rows_fingerprint(events: DataFrame, name: str) -> DataFrame:
    """(event_date, <name>) from the count and hash sum of each day's rows."""
    per_day = events.groupBy(event_date("time").alias("event_date")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(_row_hash(events)).alias("_h")
    )
    return per_day.select("event_date", F.concat_ws(":", F.col("_n").cast("string"), F.col("_h").cast("string")).alias(name))


def profile_fingerprint(active: DataFrame, profiles: DataFrame) -> DataFrame:
    """(event_date, profiles_fp): a digest of the profile tuples of each day's active users."""
    per_user = profiles.groupBy("user_id").agg(
        F.sum(F.xxhash64(*[F.col(c) for c in profiles.columns]).cast("decimal(38,0)")).alias("_p")
    )
    joined = active.join(per_user, "user_id", "left")
    return joined.groupBy("event_date").agg(
        F.sum(F.xxhash64(F.col("user_id"), F.col("_p")).cast("decimal(38,0)")).cast("string").alias("profiles_fp")
    )


def combine(parts: list[DataFrame]) -> DataFrame:
    """Joins per-day fingerprint parts into one fingerprint string per day."""
    out = parts[0]
    for p in parts[1:]:
        out = out.join(p, "event_date", "full")
    names = [c for c in out.columns if c != "event_date"]
    return out.select("event_date", F.concat_ws("|", *[F.coalesce(F.col(c), F.lit("-")) for c in names]).alias("fingerprint"))


def changed_days(spark: SparkSession, current: DataFrame, state_path: str) -> tuple[DataFrame, list[dt.date]]:
    """Checkpoints the current fingerprints and lists the days that differ from the stored ones.

    The list has at most one entry per calendar day of the input, so collecting it is bounded.
    """
    ensure_checkpoint_dir(spark)
    snapshot = current.checkpoint(eager=True)
    stored = read_if_exists(spark, state_path, FINGERPRINT_SCHEMA)
    outdated = read_if_exists(spark, f"{state_path}_outdated", FINGERPRINT_SCHEMA)
    if stored is not None and outdated is not None:
        stored = stored.join(outdated.select("event_date"), "event_date", "left_anti")
    if stored is None:
        diff = snapshot
    else:
        diff = snapshot.join(stored.withColumnRenamed("fingerprint", "_old"), "event_date", "left").where(
            F.col("_old").isNull() | (F.col("_old") != F.col("fingerprint"))
        )
    days = sorted(r.event_date for r in diff.select("event_date").collect())
    return snapshot, days


def mark_outdated(spark: SparkSession, state_path: str, days: list[dt.date]) -> None:
    """Notes days rewritten without a new fingerprint, so that the next comparison redoes them."""
    if days:
        spark.createDataFrame([(d,) for d in days], "event_date date").coalesce(1).write.mode("append").parquet(f"{state_path}_outdated")


def save_fingerprints(snapshot: DataFrame, state_path: str) -> None:
    """Stores the fingerprints the last successful rewrite was based on; none of them is outdated."""
    snapshot.coalesce(1).write.mode("overwrite").parquet(state_path)
    snapshot.select("event_date").limit(0).write.mode("overwrite").parquet(f"{state_path}_outdated")


def on_days(events: DataFrame, days: list[dt.date]) -> DataFrame:
    """Rows on the listed days; the min/max range reaches the scan, the list makes it exact."""
    d = event_date("time")
    return events.where(d.between(F.lit(min(days)), F.lit(max(days))) & d.isin(days))


PROFILE_KEY = ["user_id", "gender", "age", "os"]


def profile_state(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """(user_id, gender, age, os, from_feed): feed tuples of feed users, sent-message tuples of the rest.

    The same tuples as the rollup's profiles, flagged by origin so that added rows can update them.
    """
    from_feed = feed.select(*PROFILE_KEY).distinct().withColumn("from_feed", F.lit(True))
    feed_ids = feed.select("user_id").distinct()
    from_messages = (
        messages.select(*PROFILE_KEY).distinct().join(feed_ids, "user_id", "left_anti").withColumn("from_feed", F.lit(False))
    )
    return from_feed.unionByName(from_messages)


def merge_profiles(stored: DataFrame, new_feed: DataFrame, new_messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The profile state after rows were added, and the users whose profile tuples changed.

    Only users acting in the added rows can change. Their tuples are the stored ones plus the
    added ones; feed tuples win, so a user seen in the feed keeps only feed tuples. A user whose
    tuple set differs from the stored one (including a first profile) is changed.
    """
    touched = new_feed.select("user_id").unionByName(new_messages.select("user_id")).distinct()
    before = stored.join(touched, "user_id", "left_semi")
    candidates = before.unionByName(new_feed.select(*PROFILE_KEY).withColumn("from_feed", F.lit(True))).unionByName(
        new_messages.select(*PROFILE_KEY).withColumn("from_feed", F.lit(False))
    )
    has_feed = candidates.groupBy("user_id").agg(F.max(F.col("from_feed").cast("int")).alias("_feed"))
    after = (
        candidates.join(has_feed, "user_id")
        .where(F.col("from_feed").cast("int") == F.col("_feed"))
        .select(*PROFILE_KEY, "from_feed")
        .distinct()
    )
    old_tuples, new_tuples = before.select(*PROFILE_KEY), after.select(*PROFILE_KEY)
    changed = new_tuples.subtract(old_tuples).unionByName(old_tuples.subtract(new_tuples)).select("user_id").distinct()
    merged = stored.join(touched, "user_id", "left_anti").unionByName(after)
    return merged, changed


def activity_pairs(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Distinct (user_id, event_date) of every user active on a day: feed, sent or received."""
    d = event_date("time")
    return (
        feed.select("user_id", d.alias("event_date"))
        .unionByName(messages.select("user_id", d.alias("event_date")))
        .unionByName(messages.select(F.col("receiver_id").alias("user_id"), d.alias("event_date")))
        .distinct()
    )
