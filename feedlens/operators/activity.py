"""Per-user activity, profiles and the daily dimension rollup.

Aggregations run before joins, so every join sees one row per user; profile tuples are distinct
per user and bounded by how often a user's profile changes, not by how active the user is.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.columns import count_action, event_date, lit_date, null_as_unknown

PROFILE_COLUMNS = ["gender", "age", "os"]
COUNTERS = ["views", "likes", "messages_received", "messages_sent", "users_received", "users_sent"]
DIMENSIONS = ["gender", "age", "os"]


def on_day(events: DataFrame, day: dt.date | str) -> DataFrame:
    """Rows whose calendar date is ``day``; reaches the Parquet scan as a time range."""
    return events.where(event_date("time") == lit_date(day))


def between_days(events: DataFrame, first: dt.date | str, last: dt.date | str) -> DataFrame:
    """Rows whose calendar date lies in [first, last], both ends inclusive."""
    return events.where(event_date("time").between(lit_date(first), lit_date(last)))


def feed_user_stats(feed: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Likes and views per user (and optional extra keys) over the given rows."""
    keys = (keys or []) + ["user_id"]
    return feed.groupBy(*keys).agg(count_action("like").alias("likes"), count_action("view").alias("views"))


def messages_sent_stats(messages: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Messages sent and distinct recipients per sender."""
    keys = (keys or []) + ["user_id"]
    return messages.groupBy(*keys).agg(
        F.count_distinct("receiver_id").alias("users_sent"), F.count(F.lit(1)).alias("messages_sent")
    )


def messages_received_stats(messages: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Messages received and distinct senders per recipient."""
    keys = (keys or []) + ["receiver_id"]
    return messages.groupBy(*keys).agg(
        F.count_distinct("user_id").alias("users_received"), F.count(F.lit(1)).alias("messages_received")
    )


def message_user_stats(messages: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Sent and received counts per user, one row per id that sent or received.

    Both sides are aggregated first and joined on a shared key, so both arrive hash-partitioned
    by user and the full outer join adds no exchange. Missing sides become 0.
    """
    keys = keys or []
    sent = messages_sent_stats(messages, keys)
    received = messages_received_stats(messages, keys).withColumnRenamed("receiver_id", "user_id")
    joined = sent.join(received, keys + ["user_id"], "full")
    return joined.select(
        *keys,
        "user_id",
        *[F.coalesce(F.col(c), F.lit(0).cast("long")).alias(c)
          for c in ["users_sent", "messages_sent", "users_received", "messages_received"]],
    )


def distinct_profiles(feed: DataFrame) -> DataFrame:
    """Distinct (user_id, age, gender, os, source) tuples; nulls are values of their own."""
    return feed.select("user_id", "age", "gender", "os", "source").distinct()


def message_only_profiles(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Distinct (user_id, gender, age, os) of senders whose id never appears in the feed."""
    feed_ids = feed.select("user_id").distinct()
    senders = messages.select("user_id", *PROFILE_COLUMNS).distinct()
    return senders.join(feed_ids, "user_id", "left_anti")


def user_profiles(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Profile tuples of every acting user: from the feed, else from the messages they sent."""
    from_feed = feed.select("user_id", *PROFILE_COLUMNS).distinct()
    return from_feed.unionByName(message_only_profiles(feed, messages))


def user_daily_activity(
    feed: DataFrame, messages: DataFrame, profiles: DataFrame, keys: list[str] | None = None
) -> DataFrame:
    """Feed and messenger counters per user (and keys), each joined to the user's profile tuples.

    ``feed`` and ``messages`` are already restricted to the period; ``profiles`` covers all
    history. A user with no profile keeps one row with null gender, age and os. Pass
    ``keys=['event_date']`` with an event_date column to compute many days at once.
    """
    keys = keys or []
    feed_stats = feed_user_stats(feed, keys)
    msg_stats = message_user_stats(messages, keys)
    counters = feed_stats.join(msg_stats, keys + ["user_id"], "full").select(
        *keys,
        "user_id",
        *[F.coalesce(F.col(c), F.lit(0).cast("long")).alias(c)
          for c in ["views", "likes", "messages_sent", "users_sent", "messages_received", "users_received"]],
    )
    return counters.join(profiles.select("user_id", *PROFILE_COLUMNS), "user_id", "left")


def dimension_rollup(activity: DataFrame, date_col: str = "event_date") -> DataFrame:
    """Sums the six counters by gender, by age and by OS in one grouping-sets aggregate.

    Dimension values are text (integers in decimal, os as stored); a missing value is 'unknown'.
    """
    sets = [[date_col, d] for d in DIMENSIONS]
    grouped = activity.groupingSets(sets, date_col, *DIMENSIONS).agg(
        *[F.sum(c).cast("long").alias(c) for c in COUNTERS],
        F.grouping("gender").alias("_g_gender"),
        F.grouping("age").alias("_g_age"),
    )
    dimension = F.when(F.col("_g_gender") == 0, "gender").when(F.col("_g_age") == 0, "age").otherwise("os")
    value = (
        F.when(F.col("_g_gender") == 0, null_as_unknown("gender"))
        .when(F.col("_g_age") == 0, null_as_unknown("age"))
        .otherwise(null_as_unknown("os"))
    )
    return grouped.select(
        F.col(date_col).alias("event_date"), dimension.alias("dimension"), value.alias("dimension_value"), *COUNTERS
    )


def with_event_date(events: DataFrame) -> DataFrame:
    return events.withColumn("event_date", event_date("time"))


def daily_rollup(feed: DataFrame, messages: DataFrame, profiles: DataFrame) -> DataFrame:
    """Dimension rollup of every day present in ``feed`` and ``messages`` (already filtered)."""
    activity = user_daily_activity(with_event_date(feed), with_event_date(messages), profiles, ["event_date"])
    return dimension_rollup(activity)


def both_services_dau(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Users per day with a feed row and a sent message on that same day."""
    feed_days = feed.select(event_date("time").alias("event_date"), "user_id").distinct()
    sent_days = messages.select(event_date("time").alias("event_date"), "user_id").distinct()
    both = feed_days.join(sent_days, ["event_date", "user_id"], "left_semi")
    return both.groupBy("event_date").agg(F.count(F.lit(1)).alias("users"))


def feed_only_users(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Distinct feed users who never sent a message, with feed and messenger user counts."""
    feed_ids = feed.select("user_id").distinct()
    sender_ids = messages.select("user_id").distinct()
    only = feed_ids.join(sender_ids, "user_id", "left_anti")
    return only.agg(F.count(F.lit(1)).alias("users")).select(
        "users",
        feed_ids.select(F.count(F.lit(1))).scalar().alias("feed_users"),
        sender_ids.select(F.count(F.lit(1))).scalar().alias("messenger_users"),
    )
