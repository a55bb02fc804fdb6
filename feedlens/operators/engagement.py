"""How people use the app over time: feed sessions, and audiences over sliding windows of days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.columns import count_action, event_date, ratio
from feedlens.operators.ranking import exact_quantiles
from feedlens.session import ensure_checkpoint_dir

SESSION_GAP_MINUTES = 30
AUDIENCE_DAYS = {"dau": 1, "wau": 7, "mau": 30}
SERVICES = ["feed", "messenger", "app"]


def half_hour(ts: str) -> Column:
    """Number of the 30-minute slice that holds a time, counted without a time zone."""
    return F.datediff(F.to_date(ts), F.lit("1970-01-01")) * 48 + F.hour(ts) * 2 + F.floor(F.minute(ts) / SESSION_GAP_MINUTES)


def microseconds(later: str, earlier: str) -> Column:
    """Time between two wall-clock times in microseconds, exactly."""
    seconds = F.expr(f"CAST(CAST({later} - {earlier} AS INTERVAL SECOND) AS DECIMAL(18, 6))")
    return (seconds * 1_000_000).cast("long")


def feed_sessions(feed: DataFrame) -> DataFrame:
    """One row per session: a user's feed rows with neighbours at most 30 minutes apart.

    Rows of one user in the same half hour always belong together, so they are summed first, wherever they are.
    Only these sums are put in order, at most 48 a day even for an account that never rests.
    """
    slices = feed.groupBy("user_id", half_hour("time").alias("slice")).agg(
        F.min("time").alias("first"), F.max("time").alias("last"), count_action("view").alias("views"), count_action("like").alias("likes")
    )
    by_time = Window.partitionBy("user_id").orderBy("slice")
    starts = F.coalesce(F.col("first") - F.lag("last").over(by_time) > F.expr(f"INTERVAL {SESSION_GAP_MINUTES} MINUTES"), F.lit(True))
    numbered = slices.withColumn("starts", starts.cast("int")).withColumn("session", F.sum("starts").over(by_time))
    return numbered.groupBy("user_id", "session").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("views").alias("views"), F.sum("likes").alias("likes")
    )


def daily_sessions(sessions: DataFrame) -> DataFrame:
    """Sessions by the day they begin: users, sessions, what they saw and liked, and how long they stayed.

    The sessions are saved once, as sums and medians both read them.
    """
    ensure_checkpoint_dir(sessions.sparkSession)
    rows = sessions.select("user_id", event_date("first").alias("event_date"), "views", "likes", microseconds("last", "first").alias("length")).checkpoint()
    per_user = rows.groupBy("event_date", "user_id").agg(F.count("*").alias("sessions"), *(F.sum(c).alias(c) for c in ("views", "likes", "length")))
    days = per_user.groupBy("event_date").agg(F.count("*").alias("users"), *(F.sum(c).alias(c) for c in ("sessions", "views", "likes", "length")))
    medians = exact_quantiles(rows, ["event_date"], "length", {"median": 0.5}).select("event_date", "median")
    return days.join(medians, "event_date").select(
        "event_date", "users", "sessions", "views", "likes",
        (F.col("length") / F.col("sessions") / 1_000_000).alias("mean_seconds"), (F.col("median") / 1_000_000).alias("median_seconds"),
    )


def active_audience(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Exact distinct users per service over 1, 7 and 30 days up to every active day, with stickiness.

    An active day makes its user count on that day and the days after it, until the window has passed or the user
    is active again. So each active day adds one user when its stretch begins and takes one away when it ends, and
    running sums over the days give the audiences; no row is copied for every day of a window.
    """
    days = feed.select("user_id", event_date("time").alias("day"), F.lit(1).alias("feed"), F.lit(0).alias("messenger")).unionByName(
        messages.select("user_id", event_date("time").alias("day"), F.lit(0).alias("feed"), F.lit(1).alias("messenger"))
    )
    days = days.groupBy("user_id", "day").agg(F.max("feed").alias("feed"), F.max("messenger").alias("messenger")).withColumn("app", F.lit(1))
    later = Window.partitionBy("user_id").orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("*", *(F.min(F.when(F.col(s) == 1, F.col("day"))).over(later).alias(f"next_{s}") for s in SERVICES))

    def change(service: str, audience: str, day: Column, step: int) -> Column:
        steps = (F.lit(step if a == audience else 0).alias(a) for a in AUDIENCE_DAYS)
        return F.struct(F.lit(service).alias("service"), F.when(F.col(service) == 1, day).alias("event_date"), *steps)

    changes = []
    for s in SERVICES:
        for audience, n in AUDIENCE_DAYS.items():
            end = F.least(F.date_add("day", n), F.col(f"next_{s}"))
            changes += [change(s, audience, F.col("day"), 1), change(s, audience, end, -1)]
    moved = days.select(F.inline(F.array(*changes))).where(F.col("event_date").isNotNull())
    moved = moved.groupBy("service", "event_date").agg(
        *(F.sum(a).alias(a) for a in AUDIENCE_DAYS), F.max("dau").alias("active")
    )
    so_far = Window.partitionBy("service").orderBy("event_date")
    counts = moved.select("service", "event_date", "active", *(F.sum(a).over(so_far).alias(a) for a in AUDIENCE_DAYS))
    return counts.where(F.col("active") > 0).select("service", "event_date", *AUDIENCE_DAYS, ratio("dau", "mau").alias("stickiness"))
