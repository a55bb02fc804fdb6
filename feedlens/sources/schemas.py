"""Declared schemas of the input logs, so reads never depend on inference."""

from __future__ import annotations

from pyspark.sql import types as T

_PROFILE = [
    T.StructField("gender", T.IntegerType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("os", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("exp_group", T.IntegerType()),
    T.StructField("country", T.StringType()),
    T.StructField("city", T.StringType()),
]

# One row per view or like in the news feed.
FEED_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("time", T.TimestampNTZType()),
        T.StructField("action", T.StringType()),
        *_PROFILE,
    ]
)

# One row per message sent; the profile columns describe the sender.
MESSAGE_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("receiver_id", T.LongType()),
        T.StructField("time", T.TimestampNTZType()),
        *_PROFILE,
    ]
)

# The logs as nightly loads bring them: rows with the same loaded_at form a load, and a load may withdraw an earlier one.
_LOAD = [T.StructField("loaded_at", T.TimestampNTZType()), T.StructField("replaces", T.TimestampNTZType())]
FEED_LOAD_SCHEMA = T.StructType([*_LOAD, *FEED_SCHEMA.fields])
MESSAGE_LOAD_SCHEMA = T.StructType([*_LOAD, *MESSAGE_SCHEMA.fields])

# Per-user totals exported from an earlier experiment; row_index is the file's unnamed index.
EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("row_index", T.LongType()),
        T.StructField("exp_group", T.IntegerType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("likes", T.LongType()),
        T.StructField("views", T.LongType()),
        T.StructField("ctr", T.DoubleType()),
    ]
)

# The per-user unit table every experiment test works on.
UNIT_SCHEMA = T.StructType(
    [
        T.StructField("exp_group", T.IntegerType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("likes", T.LongType()),
        T.StructField("views", T.LongType()),
        T.StructField("ctr", T.DoubleType()),
    ]
)

# The stored daily rollup, partitioned by event_date.
ROLLUP_SCHEMA = T.StructType(
    [
        T.StructField("dimension", T.StringType()),
        T.StructField("dimension_value", T.StringType()),
        T.StructField("views", T.LongType()),
        T.StructField("likes", T.LongType()),
        T.StructField("messages_received", T.LongType()),
        T.StructField("messages_sent", T.LongType()),
        T.StructField("users_received", T.LongType()),
        T.StructField("users_sent", T.LongType()),
        T.StructField("event_date", T.DateType()),
    ]
)

# Profile tuples of every user, and whether they come from the feed.
PROFILE_SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("gender", T.IntegerType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("os", T.StringType()),
        T.StructField("from_feed", T.BooleanType()),
    ]
)

# The stored slot history, partitioned by the bucket's day.
SLOT_HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("os", T.StringType()),
        T.StructField("bucket", T.TimestampNTZType()),
        T.StructField("active_users", T.LongType()),
        T.StructField("likes", T.LongType()),
        T.StructField("views", T.LongType()),
        T.StructField("messages", T.LongType()),
        T.StructField("day", T.DateType()),
    ]
)

# Rows waiting to be sent by any notifier: reports and alerts.
OUTBOX_SCHEMA = T.StructType(
    [
        T.StructField("message_key", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("period", T.StringType()),
        T.StructField("text", T.StringType()),
    ]
)

# What each load adds to a day, one row per user; ``load`` names the load in folder names.
LOAD_LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("replaces", T.TimestampNTZType()),
        T.StructField("views", T.LongType()),
        T.StructField("likes", T.LongType()),
        T.StructField("messages", T.LongType()),
        T.StructField("load", T.StringType()),
        T.StructField("event_date", T.DateType()),
    ]
)

# Daily KPIs as they stood after each load.
RESTATEMENT_SCHEMA = T.StructType(
    [
        T.StructField("service", T.StringType()),
        T.StructField("loaded_at", T.TimestampNTZType()),
        T.StructField("event_date", T.DateType()),
        T.StructField("dau", T.LongType()),
        T.StructField("views", T.LongType()),
        T.StructField("likes", T.LongType()),
        T.StructField("messages", T.LongType()),
        T.StructField("restated", T.BooleanType()),
    ]
)

# A sketch of the users of each day and segment.
USER_SKETCH_SCHEMA = T.StructType(
    [
        T.StructField("dimension", T.StringType()),
        T.StructField("segment", T.StringType()),
        T.StructField("users", T.BinaryType()),
        T.StructField("event_date", T.DateType()),
    ]
)

TABLE_SCHEMAS = {
    "feed_actions": FEED_SCHEMA,
    "message_actions": MESSAGE_SCHEMA,
    "experiment_export": EXPORT_SCHEMA,
    "feed_loads": FEED_LOAD_SCHEMA,
    "message_loads": MESSAGE_LOAD_SCHEMA,
}
