"""Anomaly alert jobs: seasonal baselines, IQR scoring, alert texts, history and backtests."""

from __future__ import annotations

import datetime as dt
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.functions.columns import lit_ts
from feedlens.operators import monitoring as ops
from feedlens.plans.defaults import ALERT_COEF, ALERT_FIRST_DAY, ALERT_LAST_DAY, DRIFT_FIRST_DAY, REPORT_DAY, SNAPSHOT_NOW
from feedlens.session import ensure_checkpoint_dir, fresh_dir
from feedlens.sources.sinks import append_outbox, write_partitions
from feedlens.sources.tables import feed_actions, message_actions

LOOKBACK_DAYS = 14
BUCKET = dt.timedelta(minutes=15)
OUTAGE_NOW = dt.datetime(2025, 12, 27, 15)


def last_closed_bucket(now: dt.datetime) -> dt.datetime:
    """Start of the last complete 15-minute bucket before ``now``."""
    floor = now.replace(minute=now.minute - now.minute % 15, second=0, microsecond=0)
    return floor - BUCKET


def _inputs(spark: SparkSession, tables_dir: str, first: dt.date, last: dt.date) -> tuple[DataFrame, DataFrame]:
    lo = first - dt.timedelta(days=LOOKBACK_DAYS)
    return (
        ops.in_days(feed_actions(spark, tables_dir), lo, last),
        ops.in_days(message_actions(spark, tables_dir), lo, last),
    )


def slot_values(spark: SparkSession, tables_dir: str, first: dt.date, last: dt.date) -> DataFrame:
    """Slot metrics of [first - 14 days, last], computed once and checkpointed.

    Scoring reads them several times (observed values, history, the OS list); the table has one
    row per OS, bucket and metric, so saving it is cheap and the logs are scanned once.
    """
    feed, messages = _inputs(spark, tables_dir, first, last)
    ensure_checkpoint_dir(spark)
    return ops.slot_values(feed, messages).checkpoint(eager=True)


def same_slot_values(spark: SparkSession, tables_dir: str, bucket: dt.datetime, now: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Slot metrics of one bucket and the same time on the 14 days before, and every OS seen in these days before ``now``.

    The logs are filtered to 15 short time ranges before anything is counted; the OS list reads only two columns.
    """
    feed, messages = (df.where(F.col("time") < lit_ts(now)) for df in _inputs(spark, tables_dir, bucket.date(), bucket.date()))
    starts = [bucket - dt.timedelta(days=n) for n in range(LOOKBACK_DAYS + 1)]
    in_slot = reduce(or_, ((F.col("time") >= lit_ts(t)) & (F.col("time") < lit_ts(t + BUCKET)) for t in starts))
    ensure_checkpoint_dir(spark)
    values = ops.slot_values(feed.where(in_slot), messages.where(in_slot)).checkpoint(eager=True)
    return values, ops.seen_oses(feed, messages)


def scored_range(
    spark: SparkSession, tables_dir: str, from_day: dt.date, to_day: dt.date, now: dt.datetime, coef: float | None
) -> tuple[DataFrame, DataFrame]:
    """(observed slot values, scored grid) for every bucket of [from_day, to_day] closed by ``now``."""
    values = slot_values(spark, tables_dir, from_day, to_day)
    end = min(dt.datetime.combine(to_day, dt.time(23, 45)), last_closed_bucket(now))
    grid = ops.bucket_grid(ops.value_oses(values), dt.datetime.combine(from_day, dt.time()), end)
    return values, ops.score_buckets(values, grid, coef)


def seasonal_baseline(
    spark: SparkSession, tables_dir: str, from_day: dt.date = ALERT_FIRST_DAY, to_day: dt.date = ALERT_LAST_DAY
) -> DataFrame:
    """Same-slot quartiles over the 14 previous days for every observed bucket of the range."""
    feed, messages = _inputs(spark, tables_dir, from_day, to_day)
    return ops.seasonal_baseline(ops.slot_values(feed, messages), from_day, to_day)


def iqr_alerts(
    spark: SparkSession, tables_dir: str, from_day: dt.date = ALERT_FIRST_DAY, to_day: dt.date = ALERT_LAST_DAY,
    now: dt.datetime = SNAPSHOT_NOW, coef: float = ALERT_COEF,
) -> DataFrame:
    """Every closed bucket of the range scored per OS and metric against its IQR bounds."""
    return scored_range(spark, tables_dir, from_day, to_day, now, coef)[1]


def alert_messages(
    spark: SparkSession, tables_dir: str, from_day: dt.date = ALERT_FIRST_DAY, to_day: dt.date = ALERT_LAST_DAY,
    now: dt.datetime = SNAPSHOT_NOW, coef: float = ALERT_COEF,
) -> DataFrame:
    """One keyed text per flagged bucket, OS and metric."""
    return ops.alert_messages(iqr_alerts(spark, tables_dir, from_day, to_day, now, coef))


def alert_history(
    spark: SparkSession, tables_dir: str, from_day: dt.date = ALERT_FIRST_DAY, to_day: dt.date = ALERT_LAST_DAY,
    now: dt.datetime = SNAPSHOT_NOW, coef: float = ALERT_COEF,
) -> DataFrame:
    """The same-slot series behind each alert of the range."""
    values, scored = scored_range(spark, tables_dir, from_day, to_day, now, coef)
    return ops.alert_history(values, scored)


def alert_backtest_summary(
    spark: SparkSession, tables_dir: str, from_day: dt.date = ALERT_FIRST_DAY, to_day: dt.date = ALERT_LAST_DAY,
    now: dt.datetime = SNAPSHOT_NOW, coefs: tuple[float, ...] = (1.5, 2.0, 3.0),
) -> DataFrame:
    """How often the rule fires per coefficient, OS and metric over the range."""
    _, scored = scored_range(spark, tables_dir, from_day, to_day, now, None)
    return ops.backtest_summary(scored, list(coefs))


def anomaly_alert_run(
    spark: SparkSession, tables_dir: str, now: dt.datetime = SNAPSHOT_NOW, coef: float = ALERT_COEF,
    outbox_path: str | None = None, series_path: str | None = None,
) -> DataFrame:
    """The 15-minute alert job: score the last closed bucket and append its alerts to the outbox once.

    The same-slot series behind each alert is stored in partition alert_bucket of the series table.
    Returns the scored rows of that bucket, one per OS and metric.
    """
    bucket = last_closed_bucket(now)
    values, oses = same_slot_values(spark, tables_dir, bucket, now)
    grid = ops.bucket_grid(oses, bucket, bucket)
    scored = ops.score_buckets(values, grid, coef).checkpoint(eager=True)  # a few rows that messages, series and result share
    outbox = outbox_path or fresh_dir(spark, "alert-outbox")
    messages_out = ops.alert_messages(scored).select(
        "message_key", F.lit("alert").alias("kind"), F.date_format("bucket", "yyyy-MM-dd HH:mm:ss").alias("period"), "text"
    )
    append_outbox(spark, messages_out, outbox)
    write_partitions(ops.alert_history(values, scored), series_path or fresh_dir(spark, "alert-series"), "alert_bucket")
    return scored


def alert_run_series(spark: SparkSession, tables_dir: str, now: dt.datetime = SNAPSHOT_NOW) -> DataFrame:
    """The last closed bucket and the same time on the 14 days before, per OS and metric: what an alert's chart shows."""
    bucket = last_closed_bucket(now)
    return ops.slot_series(*same_slot_values(spark, tables_dir, bucket, now), bucket)


def alert_run_outage(spark: SparkSession, tables_dir: str, outbox_path: str | None = None) -> DataFrame:
    """The alert job at 15:00 on 2025-12-27, in the middle of an iOS feed outage: a total drop must raise alerts."""
    return anomaly_alert_run(spark, tables_dir, OUTAGE_NOW, outbox_path=outbox_path)


def drift_alerts(
    spark: SparkSession, tables_dir: str, first_day: dt.date = DRIFT_FIRST_DAY, last_day: dt.date = REPORT_DAY, outbox_path: str | None = None
) -> DataFrame:
    """The daily check for slow drifts: every watched day's metrics per OS, and one outbox message per alert."""
    ensure_checkpoint_dir(spark)
    scores = ops.drift_scores(feed_actions(spark, tables_dir), message_actions(spark, tables_dir), first_day, last_day).checkpoint()
    append_outbox(spark, ops.drift_messages(scores), outbox_path or fresh_dir(spark, "drift-outbox"))
    return scores.select("os", "metric", "event_date", "value", "sum_up", "sum_down", "is_alert")


# Reference SQL (DuckDB) for the jobs above at their default parameters.
_SLOT_VALUES = """
f AS (SELECT os, time_bucket(INTERVAL 15 MINUTE, time) AS bucket, CAST(count(DISTINCT user_id) AS DOUBLE) AS feed_users,
             CAST(count(*) FILTER (WHERE action = 'like') AS DOUBLE) AS likes,
             CAST(count(*) FILTER (WHERE action = 'view') AS DOUBLE) AS views
      FROM feed_actions WHERE os IS NOT NULL AND CAST(time AS DATE) BETWEEN DATE '2025-12-01' AND DATE '2025-12-29'
      GROUP BY 1, 2),
m AS (SELECT os, time_bucket(INTERVAL 15 MINUTE, time) AS bucket, CAST(count(DISTINCT user_id) AS DOUBLE) AS message_users,
             CAST(count(*) AS DOUBLE) AS messages
      FROM message_actions WHERE os IS NOT NULL AND CAST(time AS DATE) BETWEEN DATE '2025-12-01' AND DATE '2025-12-29'
      GROUP BY 1, 2),
obs AS (SELECT os, bucket, 'feed_users' AS metric, feed_users AS value FROM f
        UNION ALL SELECT os, bucket, 'likes', likes FROM f
        UNION ALL SELECT os, bucket, 'views', views FROM f
        UNION ALL SELECT os, bucket, 'ctr', likes / NULLIF(views, 0) FROM f
        UNION ALL SELECT os, bucket, 'message_users', message_users FROM m
        UNION ALL SELECT os, bucket, 'messages', messages FROM m)
"""

SEASONAL_BASELINE_SQL = f"""
WITH {_SLOT_VALUES},
s AS (SELECT *, CAST(bucket AS DATE) - DATE '1970-01-01' AS d, hour(bucket) * 60 + minute(bucket) AS slot FROM obs),
q AS (SELECT os, metric, bucket, count(value) OVER w AS n_baseline,
             quantile_cont(value, 0.25) OVER w AS q1, quantile_cont(value, 0.75) OVER w AS q3
      FROM s WINDOW w AS (PARTITION BY os, metric, slot ORDER BY d RANGE BETWEEN 14 PRECEDING AND 1 PRECEDING))
SELECT * FROM q WHERE CAST(bucket AS DATE) BETWEEN DATE '2025-12-15' AND DATE '2025-12-29'
"""

IQR_ALERTS_SQL = f"""
WITH {_SLOT_VALUES},
oses AS (SELECT os FROM feed_actions WHERE os IS NOT NULL AND CAST(time AS DATE) BETWEEN DATE '2025-12-01' AND DATE '2025-12-29'
         UNION SELECT os FROM message_actions WHERE os IS NOT NULL AND CAST(time AS DATE) BETWEEN DATE '2025-12-01' AND DATE '2025-12-29'),
b AS (SELECT generate_series AS bucket FROM generate_series(TIMESTAMP '2025-12-15 00:00:00', TIMESTAMP '2025-12-29 11:45:00', INTERVAL 15 MINUTE)),
k AS (SELECT * FROM (VALUES ('feed_users'), ('likes'), ('views'), ('ctr'), ('message_users'), ('messages')) t(metric)),
grid AS (SELECT os, metric, bucket FROM oses, k, b),
rows_ AS (SELECT g.os, g.metric, g.bucket, o.value AS obs, TRUE AS scored
          FROM grid g LEFT JOIN obs o ON o.os = g.os AND o.metric = g.metric AND o.bucket = g.bucket
          UNION ALL
          SELECT o.os, o.metric, o.bucket, o.value, FALSE FROM obs o
          WHERE NOT EXISTS (SELECT 1 FROM grid g WHERE g.os = o.os AND g.metric = o.metric AND g.bucket = o.bucket)),
s AS (SELECT *, CAST(bucket AS DATE) - DATE '1970-01-01' AS d, hour(bucket) * 60 + minute(bucket) AS slot FROM rows_),
q AS (SELECT os, metric, bucket, scored,
             CASE WHEN obs IS NOT NULL THEN obs WHEN metric <> 'ctr' THEN 0.0 END AS value,
             count(obs) OVER w AS n, quantile_cont(obs, 0.25) OVER w AS q1, quantile_cont(obs, 0.75) OVER w AS q3
      FROM s WINDOW w AS (PARTITION BY os, metric, slot ORDER BY d RANGE BETWEEN 14 PRECEDING AND 1 PRECEDING))
SELECT os, metric, bucket, value, q1 - 1.5 * (q3 - q1) AS lower, q3 + 1.5 * (q3 - q1) AS upper,
       CASE WHEN n > 0 AND value IS NOT NULL THEN value < q1 - 1.5 * (q3 - q1) OR value > q3 + 1.5 * (q3 - q1) END AS is_alert
FROM q WHERE scored
"""

ALERT_RUN_SERIES_SQL = f"""
WITH {_SLOT_VALUES},
oses AS (SELECT os FROM feed_actions WHERE os IS NOT NULL AND time >= DATE '2025-12-15' AND time < TIMESTAMP '2025-12-29 12:00:00'
         UNION SELECT os FROM message_actions WHERE os IS NOT NULL AND time >= DATE '2025-12-15' AND time < TIMESTAMP '2025-12-29 12:00:00'),
k AS (SELECT * FROM (VALUES ('feed_users'), ('likes'), ('views'), ('ctr'), ('message_users'), ('messages')) t(metric)),
s AS (SELECT os, metric, bucket, value FROM obs
      WHERE hour(bucket) = 11 AND minute(bucket) = 45 AND bucket >= DATE '2025-12-15' AND bucket < DATE '2025-12-29'
      UNION ALL
      SELECT oses.os, k.metric, TIMESTAMP '2025-12-29 11:45:00', CASE WHEN k.metric = 'ctr' THEN o.value ELSE coalesce(o.value, 0) END
      FROM oses CROSS JOIN k LEFT JOIN obs o ON o.os = oses.os AND o.metric = k.metric AND o.bucket = TIMESTAMP '2025-12-29 11:45:00')
SELECT os, metric, bucket, strftime(bucket, '%d.%m') AS label, value, bucket = TIMESTAMP '2025-12-29 11:45:00' AS is_current FROM s
"""

DRIFT_ALERTS_SQL = """
WITH RECURSIVE d AS (SELECT CAST(generate_series AS DATE) AS event_date FROM generate_series(DATE '2025-11-03', DATE '2025-12-28', INTERVAL 1 DAY)),
f AS (SELECT os, CAST(time AS DATE) AS event_date, count(DISTINCT user_id) AS feed_users, count(*) FILTER (WHERE action = 'like') AS likes,
             count(*) FILTER (WHERE action = 'view') AS views FROM feed_actions WHERE os IS NOT NULL GROUP BY ALL),
m AS (SELECT os, CAST(time AS DATE) AS event_date, count(DISTINCT user_id) AS message_users, count(*) AS messages
      FROM message_actions WHERE os IS NOT NULL GROUP BY ALL),
o AS (SELECT os FROM f SEMI JOIN d USING (event_date) UNION SELECT os FROM m SEMI JOIN d USING (event_date)),
w AS (SELECT os, event_date, coalesce(feed_users, 0) AS feed_users, coalesce(likes, 0) AS likes, coalesce(views, 0) AS views,
             likes / nullif(views, 0) AS ctr, coalesce(message_users, 0) AS message_users, coalesce(messages, 0) AS messages
      FROM o CROSS JOIN d LEFT JOIN f USING (os, event_date) LEFT JOIN m USING (os, event_date)),
v AS (SELECT os, event_date, unnest(['feed_users', 'likes', 'views', 'ctr', 'message_users', 'messages']) AS metric,
             unnest([CAST(feed_users AS DOUBLE), likes, views, ctr, message_users, messages]) AS value FROM w),
b AS (SELECT os, metric, avg(value) AS mean, nullif(stddev_samp(value), 0) AS std FROM v WHERE event_date < DATE '2025-12-01' GROUP BY ALL),
s AS (SELECT os, metric, DATE '2025-11-30' AS event_date, CAST(NULL AS DOUBLE) AS value, CASE WHEN std > 0 THEN 0.0::DOUBLE END AS up,
             CASE WHEN std > 0 THEN 0.0::DOUBLE END AS down FROM b
      UNION ALL
      SELECT v.os, v.metric, v.event_date, v.value,
             CASE WHEN s.up IS NULL OR v.value IS NULL THEN s.up ELSE greatest(0, s.up + (v.value - b.mean) / b.std - 0.5) END,
             CASE WHEN s.down IS NULL OR v.value IS NULL THEN s.down ELSE greatest(0, s.down - (v.value - b.mean) / b.std - 0.5) END
      FROM s JOIN v ON v.os = s.os AND v.metric = s.metric AND v.event_date = s.event_date + 1 JOIN b ON b.os = v.os AND b.metric = v.metric)
SELECT os, metric, event_date, value, up AS sum_up, down AS sum_down, up > 5 OR down > 5 AS is_alert FROM s WHERE event_date >= DATE '2025-12-01'
"""
