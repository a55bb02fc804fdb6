"""Seasonal anomaly alerts on 15-minute slot metrics.

Metrics per OS and bucket are put in long form (os, metric, bucket, value). A bucket is scored
against the same time of day on the 14 previous calendar days: a window partitioned by
(os, metric, time-of-day slot) and ordered by day number with a range frame of -14..-1 days.
The partition count is OS x metric x 96 slots whatever the data size, and each frame holds at
most 14 values, so the exact percentile is cheap.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.columns import (
    count_action,
    day_number,
    event_date,
    lit_date,
    lit_ts,
    minute_of_day,
    quarter_hour,
    ratio,
)
from feedlens.session import ensure_checkpoint_dir

FEED_METRICS = ["feed_users", "likes", "views", "ctr"]
MESSAGE_METRICS = ["message_users", "messages"]
SLOT_METRICS = FEED_METRICS + MESSAGE_METRICS
COUNT_METRICS = ["feed_users", "likes", "views", "message_users", "messages"]


def slot_values(feed: DataFrame, messages: DataFrame, minutes: int = 15) -> DataFrame:
    """(os, bucket, metric, value) for every bucket with rows of that source; null OS ignored."""
    return metric_values(feed, messages, quarter_hour("time", minutes).alias("bucket"), "bucket")


def metric_values(feed: DataFrame, messages: DataFrame, period: Column, name: str) -> DataFrame:
    """(os, ``name``, metric, value) for every ``period``, an expression over ``time`` with that name."""
    f = feed.where(F.col("os").isNotNull()).groupBy("os", period).agg(
        F.count_distinct("user_id").cast("double").alias("feed_users"),
        count_action("like").cast("double").alias("likes"),
        count_action("view").cast("double").alias("views"),
    ).withColumn("ctr", ratio("likes", "views"))
    m = messages.where(F.col("os").isNotNull()).groupBy("os", period).agg(
        F.count_distinct("user_id").cast("double").alias("message_users"),
        F.count(F.lit(1)).cast("double").alias("messages"),
    )
    f_long = f.unpivot(["os", name], FEED_METRICS, "metric", "value")
    m_long = m.unpivot(["os", name], MESSAGE_METRICS, "metric", "value")
    return f_long.unionByName(m_long)


def in_days(events: DataFrame, first: dt.date | str, last: dt.date | str) -> DataFrame:
    return events.where(event_date("time").between(lit_date(first), lit_date(last)))


def _with_slot(df: DataFrame) -> DataFrame:
    return df.withColumn("_day", day_number(F.to_date("bucket"))).withColumn("_slot", minute_of_day("bucket"))


def _baseline_window() -> Window:
    return Window.partitionBy("os", "metric", "_slot").orderBy("_day").rangeBetween(-14, -1)


def seasonal_baseline(values: DataFrame, first: dt.date | str, last: dt.date | str) -> DataFrame:
    """Quartiles of the same slot on the 14 previous days, for each observed bucket in [first, last].

    ``values`` must cover first-14 .. last. Null values (a CTR without views) are not part of any
    baseline.
    """
    w = _baseline_window()
    with_q = _with_slot(values).select(
        "os", "metric", "bucket", "_day",
        F.count("value").over(w).alias("n_baseline"),
        F.percentile("value", F.array(F.lit(0.25), F.lit(0.75))).over(w).alias("_q"),
    )
    in_range = with_q.where(F.to_date("bucket").between(lit_date(first), lit_date(last)))
    return in_range.select(
        "os", "metric", "bucket", "n_baseline",
        F.when(F.col("n_baseline") > 0, F.col("_q")[0]).alias("q1"),
        F.when(F.col("n_baseline") > 0, F.col("_q")[1]).alias("q3"),
    )


def bucket_grid(oses: DataFrame, start: dt.datetime | str, end: dt.datetime | str, minutes: int = 15) -> DataFrame:
    """Every (os, metric, bucket) with bucket start in [start, end], generated per OS row; none if end comes first."""
    step = F.expr(f"INTERVAL {minutes} MINUTES")
    oses = oses.where(lit_ts(start) <= lit_ts(end))
    end = F.greatest(lit_ts(start), lit_ts(end))
    return oses.select(
        "os",
        F.explode(F.sequence(lit_ts(start), end, step)).alias("bucket"),
    ).select("os", "bucket", F.explode(F.array(*[F.lit(m) for m in SLOT_METRICS])).alias("metric"))


def score_buckets(values: DataFrame, grid: DataFrame, coef: float | None = 1.5) -> DataFrame:
    """Scores each grid bucket against its 14-day same-slot baseline.

    The scored value is the observed metric, or 0 for a count metric when the bucket has no
    rows (CTR then stays null). The baseline only uses observed, non-null values. Returns os,
    metric, bucket, value, q1, q3, n_baseline and, when ``coef`` is given, lower, upper, is_alert.
    """
    observed = values.select("os", "metric", "bucket", F.col("value").alias("_obs"), F.lit(True).alias("_seen"))
    scored_rows = grid.join(observed, ["os", "metric", "bucket"], "left").select(
        "os", "metric", "bucket", "_obs", F.lit(True).alias("_scored"),
    )
    history = observed.join(grid.select("os", "metric", "bucket"), ["os", "metric", "bucket"], "left_anti").select(
        "os", "metric", "bucket", "_obs", F.lit(False).alias("_scored"),
    )
    w = _baseline_window()
    both = _with_slot(scored_rows.unionByName(history))
    with_q = both.select(
        "os", "metric", "bucket", "_obs", "_scored",
        F.count("_obs").over(w).alias("n_baseline"),
        F.percentile("_obs", F.array(F.lit(0.25), F.lit(0.75))).over(w).alias("_q"),
    ).where("_scored")
    value = F.when(F.col("_obs").isNotNull(), F.col("_obs")).when(
        F.col("metric").isin(COUNT_METRICS), F.lit(0.0)
    )
    out = with_q.select(
        "os", "metric", "bucket", value.alias("value"), "n_baseline",
        F.when(F.col("n_baseline") > 0, F.col("_q")[0]).alias("q1"),
        F.when(F.col("n_baseline") > 0, F.col("_q")[1]).alias("q3"),
    )
    return out if coef is None else with_bounds(out, coef)


def with_bounds(scored: DataFrame, coef: float) -> DataFrame:
    """Adds lower/upper = q1 - coef*IQR / q3 + coef*IQR and a strict is_alert (null without a baseline)."""
    iqr = F.col("q3") - F.col("q1")
    lower = F.col("q1") - coef * iqr
    upper = F.col("q3") + coef * iqr
    alert = F.when(
        (F.col("n_baseline") > 0) & F.col("value").isNotNull(), (F.col("value") < lower) | (F.col("value") > upper)
    )
    return scored.select("os", "metric", "bucket", "value", lower.alias("lower"), upper.alias("upper"), alert.alias("is_alert"))


def seen_oses(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Distinct non-null OS values of both logs (already restricted to the period of interest)."""
    return feed.select("os").unionByName(messages.select("os")).where(F.col("os").isNotNull()).distinct()


def value_oses(values: DataFrame) -> DataFrame:
    """Distinct OS values of slot metrics; the same set as ``seen_oses`` of the logs they came from."""
    return values.select("os").distinct()


def slot_series(values: DataFrame, oses: DataFrame, bucket: dt.datetime) -> DataFrame:
    """Observed values of one time of day up to ``bucket``, which has a row for every OS and metric even without log rows."""
    current = bucket_grid(oses, bucket, bucket).join(values, ["os", "metric", "bucket"], "left")
    filled = F.coalesce("value", F.when(F.col("metric").isin(COUNT_METRICS), 0.0))
    series = current.withColumn("value", filled).unionByName(values.where(F.col("bucket") < lit_ts(bucket)))
    return series.select("os", "metric", "bucket", F.date_format("bucket", "dd.MM").alias("label"), "value", (F.col("bucket") == lit_ts(bucket)).alias("is_current"))


def alert_messages(alerts: DataFrame) -> DataFrame:
    """One text per flagged bucket with a key built from os, metric and bucket only."""
    flagged = alerts.where(F.col("is_alert"))
    key = F.concat_ws("|", F.lit("alert"), F.col("os"), F.col("metric"), F.date_format("bucket", "yyyy-MM-dd'T'HH:mm:ss"))
    text = F.format_string(
        "Alert: %s on %s is %s, outside [%s, %s] in the %s slot of %s",
        F.col("metric"), F.col("os"),
        F.format_number("value", 3), F.format_number("lower", 3), F.format_number("upper", 3),
        F.date_format("bucket", "HH:mm:ss"), F.date_format("bucket", "yyyy-MM-dd"),
    )
    return flagged.select(key.alias("message_key"), "os", "metric", "bucket", "value", "lower", "upper", text.alias("text"))


def alert_history(values: DataFrame, alerts: DataFrame) -> DataFrame:
    """For each alert, the observed same-slot values on the 14 previous days plus the alert bucket.

    Each alert is expanded to its 14 previous days and equi-joined on (os, metric, slot, day), so
    an alert meets at most 14 values. The alert bucket itself is taken from the scored row, so it
    appears even when it had no rows.
    """
    flagged = _with_slot(alerts.where(F.col("is_alert")).select("os", "metric", F.col("bucket"), "value"))
    flagged = flagged.select("os", "metric", "_slot", F.col("bucket").alias("alert_bucket"), F.col("_day").alias("_alert_day"), F.col("value").alias("_alert_value"))
    wanted = flagged.select(
        "os", "metric", "_slot", "alert_bucket",
        F.explode(F.sequence(F.col("_alert_day") - 14, F.col("_alert_day") - 1)).alias("_day"),
    )
    observed = _with_slot(values)
    past = wanted.join(observed, ["os", "metric", "_slot", "_day"]).select("os", "metric", "alert_bucket", "bucket", "value")
    own = flagged.select("os", "metric", "alert_bucket", F.col("alert_bucket").alias("bucket"), F.col("_alert_value").alias("value"))
    series = past.unionByName(own)
    return series.select("os", "metric", "alert_bucket", "bucket", F.date_format("bucket", "dd.MM").alias("label"), "value")


def backtest_summary(scored: DataFrame, coefs: list[float]) -> DataFrame:
    """Alert counts per coefficient, OS and metric from one scoring pass (quartiles reused)."""
    with_coef = scored.select("*", F.explode(F.array(*[F.lit(float(c)) for c in coefs])).alias("coef"))
    iqr = F.col("q3") - F.col("q1")
    lower = F.col("q1") - F.col("coef") * iqr
    upper = F.col("q3") + F.col("coef") * iqr
    alert = F.when(
        (F.col("n_baseline") > 0) & F.col("value").isNotNull(), (F.col("value") < lower) | (F.col("value") > upper)
    )
    flagged = with_coef.select("coef", "os", "metric", alert.alias("is_alert"))
    counts = flagged.groupBy("coef", "os", "metric").agg(
        F.count("is_alert").alias("scored"), F.count_if(F.col("is_alert")).alias("alerts")
    )
    return counts.select("coef", "os", "metric", "scored", "alerts", ratio("alerts", "scored").alias("alert_rate"))


def drift_scores(
    feed: DataFrame, messages: DataFrame, first: dt.date, last: dt.date, history_days: int = 28, slack: float = 0.5, limit: float = 5.0
) -> DataFrame:
    """Cumulative sums of each OS's daily metrics above and below their level of the days before ``first``.

    A day counts by how many standard deviations it lies from the mean of ``history_days``, less ``slack``. A sum never
    falls below 0, so it equals the running total less the lowest total so far, and small deviations to one side
    add up until they pass ``limit``. A day without a value changes nothing. There is one row per OS, metric and day.
    """
    start = first - dt.timedelta(days=history_days)
    feed, messages = in_days(feed, start, last), in_days(messages, start, last)
    days = metric_values(feed, messages, event_date("time").alias("event_date"), "event_date")
    ensure_checkpoint_dir(feed.sparkSession)
    days = days.checkpoint()
    grid = value_oses(days).select("os", F.explode(F.sequence(lit_date(start), lit_date(last))).alias("event_date"))
    grid = grid.select("os", "event_date", F.explode(F.array(*map(F.lit, SLOT_METRICS))).alias("metric"))
    value = F.coalesce("value", F.when(F.col("metric").isin(COUNT_METRICS), 0.0))
    series = grid.join(days, ["os", "event_date", "metric"], "left").withColumn("value", value)

    each = Window.partitionBy("os", "metric")
    before = F.when(F.col("event_date") < lit_date(first), F.col("value"))
    levels = series.select("*", F.avg(before).over(each).alias("mean"), F.stddev_samp(before).over(each).alias("std"))
    so_far = each.orderBy("event_date")
    z = (F.col("value") - F.col("mean")) / F.when(F.col("std") > 0, F.col("std"))
    totals = levels.where(F.col("event_date") >= lit_date(first)).select(
        "*", *(F.sum(F.coalesce(side * z - slack, F.lit(0.0))).over(so_far).alias(name) for name, side in (("up", 1), ("down", -1)))
    )
    sums = totals.select(
        "os", "metric", "event_date", "value",
        *(F.when(F.col("std") > 0, F.col(c) - F.least(F.min(c).over(so_far), F.lit(0.0))).alias(f"sum_{c}") for c in ("up", "down")),
    )
    return sums.withColumn("is_alert", (F.col("sum_up") > limit) | (F.col("sum_down") > limit))


def drift_messages(scores: DataFrame) -> DataFrame:
    """An outbox message for every day on which a metric has drifted too far."""
    day = F.date_format("event_date", "yyyy-MM-dd")
    text = F.format_string(
        "Drift: %s on %s has been %s its earlier level, now %s on %s",
        F.col("metric"), F.col("os"), F.when(F.col("sum_up") > F.col("sum_down"), "above").otherwise("below"),
        F.coalesce(F.format_number("value", 3), F.lit("n/a")), day,
    )
    key = F.concat_ws("|", F.lit("drift"), "os", "metric", day)
    return scores.where("is_alert").select(key.alias("message_key"), F.lit("drift").alias("kind"), day.alias("period"), text.alias("text"))
