"""Daily KPIs, time-bucketed activity and the long metric series behind report charts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.functions.columns import count_action, event_date, lit_ts, quarter_hour, ratio

FEED_KPI_METRICS = ["dau", "likes", "views", "ctr", "likes_per_user", "views_per_user"]
MESSAGE_KPI_METRICS = ["dau", "messages", "messages_per_user"]


def daily_feed_kpis(feed: DataFrame) -> DataFrame:
    """DAU, likes, views, CTR and per-user likes and views for each day with feed rows."""
    daily = feed.groupBy(event_date("time").alias("event_date")).agg(
        F.count_distinct("user_id").alias("dau"),
        count_action("like").alias("likes"),
        count_action("view").alias("views"),
    )
    return daily.select(
        "event_date",
        "dau",
        "likes",
        "views",
        ratio("likes", "views").alias("ctr"),
        ratio("likes", "dau").alias("likes_per_user"),
        ratio("views", "dau").alias("views_per_user"),
    )


def daily_message_kpis(messages: DataFrame) -> DataFrame:
    """Distinct senders, messages and messages per sender for each day with messages."""
    daily = messages.groupBy(event_date("time").alias("event_date")).agg(
        F.count_distinct("user_id").alias("dau"), F.count(F.lit(1)).alias("messages")
    )
    return daily.select("event_date", "dau", "messages", ratio("messages", "dau").alias("messages_per_user"))


def lifetime_feed_kpis(feed: DataFrame) -> DataFrame:
    """Feed KPIs per day plus one total row (null event_date) from a single rollup aggregate.

    The total row counts distinct users over all history, not a sum of daily users.
    """
    rolled = feed.rollup(event_date("time").alias("event_date")).agg(
        F.count_distinct("user_id").alias("users"),
        count_action("like").alias("likes"),
        count_action("view").alias("views"),
    )
    return rolled.select("event_date", "users", "likes", "views", ratio("likes", "views").alias("ctr"))


def feed_slot_metrics(feed: DataFrame, minutes: int = 15) -> DataFrame:
    """Active users, likes, views and CTR per OS and time bucket; null OS is its own group."""
    slots = feed.groupBy("os", quarter_hour("time", minutes).alias("bucket")).agg(
        F.count_distinct("user_id").alias("active_users"),
        count_action("like").alias("likes"),
        count_action("view").alias("views"),
    )
    return slots.select("os", "bucket", "active_users", "likes", "views", ratio("likes", "views").alias("ctr"))


def message_slot_metrics(messages: DataFrame, minutes: int = 15) -> DataFrame:
    """Active senders and messages per sender OS and time bucket; null OS is its own group."""
    return messages.groupBy("os", quarter_hour("time", minutes).alias("bucket")).agg(
        F.count_distinct("user_id").alias("active_users"), F.count(F.lit(1)).alias("messages")
    )


def intraday_activity(feed: DataFrame, now: dt.datetime | str, minutes: int = 15) -> DataFrame:
    """Feed activity of now's day up to (excluding) now, per bucket over all OSes."""
    now_col = lit_ts(now)
    today = feed.where((F.col("time") >= F.to_date(now_col).cast("timestamp_ntz")) & (F.col("time") < now_col))
    slots = today.groupBy(quarter_hour("time", minutes).alias("bucket")).agg(
        F.count_distinct("user_id").alias("active_users"),
        count_action("like").alias("likes"),
        count_action("view").alias("views"),
    )
    return slots.select("bucket", "active_users", "likes", "views", ratio("likes", "views").alias("ctr"))


def latest_day(kpis: DataFrame) -> DataFrame:
    """The KPI row with the greatest event_date, as one row (a global max_by, no sort)."""
    cols = [c for c in kpis.columns if c != "event_date"]
    picked = kpis.agg(F.max_by(F.struct(*kpis.columns), F.col("event_date")).alias("row"))
    return picked.select(*[F.col(f"row.{c}").alias(c) for c in ["event_date", *cols]]).where(
        F.col("event_date").isNotNull()
    )


def digest_text(kpis_row: DataFrame) -> DataFrame:
    """Adds the daily digest text and rounds CTR half to even to 3 decimals."""
    rounded = kpis_row.withColumn("ctr", F.bround("ctr", 3))
    text = F.format_string(
        "Feed on %s: DAU %d, views %d, likes %d, CTR %s",
        F.date_format("event_date", "dd.MM"),
        F.col("dau"),
        F.col("views"),
        F.col("likes"),
        F.coalesce(F.format_number("ctr", 3), F.lit("n/a")),
    )
    return rounded.withColumn("text", text)


def metric_series(kpis: DataFrame, service: str, metrics: list[str]) -> DataFrame:
    """Long form of a daily KPI table: one labelled value per service, day and metric."""
    long = kpis.select("event_date", *[F.col(m).cast("double").alias(m) for m in metrics]).unpivot(
        ["event_date"], metrics, "metric", "value"
    )
    return long.select(
        F.lit(service).alias("service"),
        "event_date",
        F.date_format("event_date", "dd-MM").alias("label"),
        "metric",
        "value",
    )
