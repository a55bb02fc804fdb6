"""KPI jobs: daily and lifetime feed and messenger KPIs, bucketed activity and chart series."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from feedlens.operators import activity as act
from feedlens.operators import kpis as ops
from feedlens.plans.defaults import ALERT_FIRST_DAY, ALERT_LAST_DAY, RUN_DATE, SNAPSHOT_NOW
from feedlens.sources.tables import feed_actions, message_actions


def _window(run_date: dt.date, days: int) -> tuple[dt.date, dt.date]:
    return run_date - dt.timedelta(days=days), run_date - dt.timedelta(days=1)


def daily_feed_kpis(spark: SparkSession, tables_dir: str, run_date: dt.date = RUN_DATE, days: int = 31) -> DataFrame:
    """Feed KPIs for each of the ``days`` days before the run date."""
    first, last = _window(run_date, days)
    return ops.daily_feed_kpis(act.between_days(feed_actions(spark, tables_dir), first, last))


def daily_message_kpis(spark: SparkSession, tables_dir: str, run_date: dt.date = RUN_DATE, days: int = 31) -> DataFrame:
    """Messenger KPIs for each of the ``days`` days before the run date."""
    first, last = _window(run_date, days)
    return ops.daily_message_kpis(act.between_days(message_actions(spark, tables_dir), first, last))


def lifetime_feed_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed KPIs per day since launch plus one all-time total row."""
    return ops.lifetime_feed_kpis(feed_actions(spark, tables_dir))


def intraday_activity(spark: SparkSession, tables_dir: str, now: dt.datetime = SNAPSHOT_NOW) -> DataFrame:
    """Feed activity so far today in 15-minute buckets."""
    return ops.intraday_activity(feed_actions(spark, tables_dir), now)


def latest_day_digest(spark: SparkSession, tables_dir: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    """The latest of the seven days before the run date, with the digest text."""
    first, last = _window(run_date, 7)
    daily = ops.daily_feed_kpis(act.between_days(feed_actions(spark, tables_dir), first, last))
    latest = ops.latest_day(daily.select("event_date", "dau", "views", "likes", "ctr"))
    return ops.digest_text(latest)


def metric_series(spark: SparkSession, tables_dir: str, run_date: dt.date = RUN_DATE, days: int = 31) -> DataFrame:
    """Long-form daily series of feed and messenger KPIs, labelled dd-MM."""
    feed = ops.metric_series(daily_feed_kpis(spark, tables_dir, run_date, days), "feed", ops.FEED_KPI_METRICS)
    msgs = ops.metric_series(daily_message_kpis(spark, tables_dir, run_date, days), "messenger", ops.MESSAGE_KPI_METRICS)
    return feed.unionByName(msgs)


def feed_slot_metrics(
    spark: SparkSession, tables_dir: str, from_day: dt.date = ALERT_FIRST_DAY, to_day: dt.date = ALERT_LAST_DAY
) -> DataFrame:
    """Feed metrics per OS and 15-minute bucket over an inclusive day range."""
    return ops.feed_slot_metrics(act.between_days(feed_actions(spark, tables_dir), from_day, to_day))


def message_slot_metrics(
    spark: SparkSession, tables_dir: str, from_day: dt.date = ALERT_FIRST_DAY, to_day: dt.date = ALERT_LAST_DAY
) -> DataFrame:
    """Messenger metrics per OS and 15-minute bucket over an inclusive day range."""
    return ops.message_slot_metrics(act.between_days(message_actions(spark, tables_dir), from_day, to_day))


# Reference SQL (DuckDB) for the jobs above at their default parameters.
DAILY_FEED_KPIS_SQL = """
SELECT CAST(time AS DATE) AS event_date, count(DISTINCT user_id) AS dau,
       count(*) FILTER (WHERE action = 'like') AS likes, count(*) FILTER (WHERE action = 'view') AS views,
       count(*) FILTER (WHERE action = 'like') / NULLIF(count(*) FILTER (WHERE action = 'view'), 0) AS ctr,
       count(*) FILTER (WHERE action = 'like') / count(DISTINCT user_id) AS likes_per_user,
       count(*) FILTER (WHERE action = 'view') / count(DISTINCT user_id) AS views_per_user
FROM feed_actions WHERE CAST(time AS DATE) BETWEEN DATE '2025-11-28' AND DATE '2025-12-28'
GROUP BY 1
"""

DAILY_MESSAGE_KPIS_SQL = """
SELECT CAST(time AS DATE) AS event_date, count(DISTINCT user_id) AS dau, count(*) AS messages,
       count(*) / count(DISTINCT user_id) AS messages_per_user
FROM message_actions WHERE CAST(time AS DATE) BETWEEN DATE '2025-11-28' AND DATE '2025-12-28'
GROUP BY 1
"""

LIFETIME_FEED_KPIS_SQL = """
SELECT CAST(time AS DATE) AS event_date, count(DISTINCT user_id) AS users,
       count(*) FILTER (WHERE action = 'like') AS likes, count(*) FILTER (WHERE action = 'view') AS views,
       count(*) FILTER (WHERE action = 'like') / NULLIF(count(*) FILTER (WHERE action = 'view'), 0) AS ctr
FROM feed_actions GROUP BY ROLLUP (CAST(time AS DATE))
"""

INTRADAY_ACTIVITY_SQL = """
SELECT time_bucket(INTERVAL 15 MINUTE, time) AS bucket, count(DISTINCT user_id) AS active_users,
       count(*) FILTER (WHERE action = 'like') AS likes, count(*) FILTER (WHERE action = 'view') AS views,
       count(*) FILTER (WHERE action = 'like') / NULLIF(count(*) FILTER (WHERE action = 'view'), 0) AS ctr
FROM feed_actions WHERE time >= TIMESTAMP '2025-12-29 00:00:00' AND time < TIMESTAMP '2025-12-29 12:00:00'
GROUP BY 1
"""

FEED_SLOT_METRICS_SQL = """
SELECT os, time_bucket(INTERVAL 15 MINUTE, time) AS bucket, count(DISTINCT user_id) AS active_users,
       count(*) FILTER (WHERE action = 'like') AS likes, count(*) FILTER (WHERE action = 'view') AS views,
       count(*) FILTER (WHERE action = 'like') / NULLIF(count(*) FILTER (WHERE action = 'view'), 0) AS ctr
FROM feed_actions WHERE CAST(time AS DATE) BETWEEN DATE '2025-12-15' AND DATE '2025-12-29'
GROUP BY 1, 2
"""

MESSAGE_SLOT_METRICS_SQL = """
SELECT os, time_bucket(INTERVAL 15 MINUTE, time) AS bucket, count(DISTINCT user_id) AS active_users, count(*) AS messages
FROM message_actions WHERE CAST(time AS DATE) BETWEEN DATE '2025-12-15' AND DATE '2025-12-29'
GROUP BY 1, 2
"""

METRIC_SERIES_SQL = """
WITH f AS (
  SELECT CAST(time AS DATE) AS event_date, count(DISTINCT user_id) AS dau,
         count(*) FILTER (WHERE action = 'like') AS likes, count(*) FILTER (WHERE action = 'view') AS views
  FROM feed_actions WHERE CAST(time AS DATE) BETWEEN DATE '2025-11-28' AND DATE '2025-12-28' GROUP BY 1),
m AS (
  SELECT CAST(time AS DATE) AS event_date, count(DISTINCT user_id) AS dau, count(*) AS messages
  FROM message_actions WHERE CAST(time AS DATE) BETWEEN DATE '2025-11-28' AND DATE '2025-12-28' GROUP BY 1),
long AS (
  SELECT 'feed' AS service, event_date, 'dau' AS metric, CAST(dau AS DOUBLE) AS value FROM f
  UNION ALL SELECT 'feed', event_date, 'likes', likes FROM f
  UNION ALL SELECT 'feed', event_date, 'views', views FROM f
  UNION ALL SELECT 'feed', event_date, 'ctr', likes / NULLIF(views, 0) FROM f
  UNION ALL SELECT 'feed', event_date, 'likes_per_user', likes / dau FROM f
  UNION ALL SELECT 'feed', event_date, 'views_per_user', views / dau FROM f
  UNION ALL SELECT 'messenger', event_date, 'dau', dau FROM m
  UNION ALL SELECT 'messenger', event_date, 'messages', messages FROM m
  UNION ALL SELECT 'messenger', event_date, 'messages_per_user', messages / dau FROM m)
SELECT service, event_date, strftime(event_date, '%d-%m') AS label, metric, value FROM long
"""
