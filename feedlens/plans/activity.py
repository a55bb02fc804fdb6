"""Daily per-user activity, profiles and service-overlap jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.operators import activity as ops
from feedlens.operators import profile_history as history
from feedlens.plans.defaults import REPORT_DAY
from feedlens.sources.tables import feed_actions, message_actions


def feed_user_day_stats(spark: SparkSession, tables_dir: str, day: dt.date = REPORT_DAY) -> DataFrame:
    """Likes and views per user on one day."""
    return ops.feed_user_stats(ops.on_day(feed_actions(spark, tables_dir), day))


def messages_sent_stats(spark: SparkSession, tables_dir: str, day: dt.date = REPORT_DAY) -> DataFrame:
    """Messages sent and distinct recipients per sender on one day."""
    return ops.messages_sent_stats(ops.on_day(message_actions(spark, tables_dir), day))


def messages_received_stats(spark: SparkSession, tables_dir: str, day: dt.date = REPORT_DAY) -> DataFrame:
    """Messages received and distinct senders per recipient on one day."""
    return ops.messages_received_stats(ops.on_day(message_actions(spark, tables_dir), day))


def message_user_stats(spark: SparkSession, tables_dir: str, day: dt.date = REPORT_DAY) -> DataFrame:
    """Sent and received counts per user on one day, 0 for a side without rows."""
    return ops.message_user_stats(ops.on_day(message_actions(spark, tables_dir), day))


def user_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile tuples of every acting user over all history."""
    return ops.user_profiles(feed_actions(spark, tables_dir), message_actions(spark, tables_dir))


def message_only_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile tuples of senders never seen in the feed."""
    return ops.message_only_profiles(feed_actions(spark, tables_dir), message_actions(spark, tables_dir))


def distinct_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct feed profile tuples with acquisition source over all history."""
    return ops.distinct_profiles(feed_actions(spark, tables_dir))


def user_daily_activity(spark: SparkSession, tables_dir: str, day: dt.date = REPORT_DAY) -> DataFrame:
    """Per-user counters of one day joined to every profile tuple of the user."""
    feed = feed_actions(spark, tables_dir)
    messages = message_actions(spark, tables_dir)
    profiles = ops.user_profiles(feed, messages)
    activity = ops.user_daily_activity(ops.on_day(feed, day), ops.on_day(messages, day), profiles)
    return activity.select(
        F.lit(day).alias("event_date"), "user_id", "gender", "age", "os",
        "views", "likes", "messages_sent", "users_sent", "messages_received", "users_received",
    )


def both_services_dau(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users per day who used the feed and sent a message on the same day."""
    return ops.both_services_dau(feed_actions(spark, tables_dir), message_actions(spark, tables_dir))


def feed_only_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed users who never sent a message, with the feed and messenger user counts."""
    return ops.feed_only_users(feed_actions(spark, tables_dir), message_actions(spark, tables_dir))


def profile_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every value of every user's profile with the time it held, from both logs."""
    return history.profile_history(feed_actions(spark, tables_dir), message_actions(spark, tables_dir))


# Reference SQL (DuckDB) for the jobs above, over views named like the tables, at the default day.
FEED_USER_DAY_STATS_SQL = """
SELECT user_id, count(*) FILTER (WHERE action = 'like') AS likes, count(*) FILTER (WHERE action = 'view') AS views
FROM feed_actions WHERE CAST(time AS DATE) = DATE '2025-12-28' GROUP BY user_id
"""

MESSAGES_SENT_STATS_SQL = """
SELECT user_id, count(DISTINCT receiver_id) AS users_sent, count(*) AS messages_sent
FROM message_actions WHERE CAST(time AS DATE) = DATE '2025-12-28' GROUP BY user_id
"""

MESSAGES_RECEIVED_STATS_SQL = """
SELECT receiver_id, count(DISTINCT user_id) AS users_received, count(*) AS messages_received
FROM message_actions WHERE CAST(time AS DATE) = DATE '2025-12-28' GROUP BY receiver_id
"""

MESSAGE_USER_STATS_SQL = """
WITH d AS (SELECT * FROM message_actions WHERE CAST(time AS DATE) = DATE '2025-12-28'),
s AS (SELECT user_id, count(DISTINCT receiver_id) AS users_sent, count(*) AS messages_sent FROM d GROUP BY user_id),
r AS (SELECT receiver_id AS user_id, count(DISTINCT user_id) AS users_received, count(*) AS messages_received
      FROM d GROUP BY receiver_id)
SELECT coalesce(s.user_id, r.user_id) AS user_id,
       coalesce(users_sent, 0) AS users_sent, coalesce(messages_sent, 0) AS messages_sent,
       coalesce(users_received, 0) AS users_received, coalesce(messages_received, 0) AS messages_received
FROM s FULL OUTER JOIN r ON s.user_id = r.user_id
"""

USER_PROFILES_SQL = """
SELECT DISTINCT user_id, gender, age, os FROM feed_actions
UNION ALL
SELECT DISTINCT user_id, gender, age, os FROM message_actions
WHERE user_id NOT IN (SELECT user_id FROM feed_actions WHERE user_id IS NOT NULL)
"""

MESSAGE_ONLY_PROFILES_SQL = """
SELECT DISTINCT user_id, gender, age, os FROM message_actions
WHERE user_id NOT IN (SELECT user_id FROM feed_actions WHERE user_id IS NOT NULL)
"""

DISTINCT_PROFILES_SQL = "SELECT DISTINCT user_id, age, gender, os, source FROM feed_actions"

USER_DAILY_ACTIVITY_SQL = """
WITH f AS (SELECT user_id, count(*) FILTER (WHERE action = 'view') AS views, count(*) FILTER (WHERE action = 'like') AS likes
           FROM feed_actions WHERE CAST(time AS DATE) = DATE '2025-12-28' GROUP BY user_id),
d AS (SELECT * FROM message_actions WHERE CAST(time AS DATE) = DATE '2025-12-28'),
s AS (SELECT user_id, count(DISTINCT receiver_id) AS users_sent, count(*) AS messages_sent FROM d GROUP BY user_id),
r AS (SELECT receiver_id AS user_id, count(DISTINCT user_id) AS users_received, count(*) AS messages_received
      FROM d GROUP BY receiver_id),
ids AS (SELECT user_id FROM f UNION SELECT user_id FROM s UNION SELECT user_id FROM r),
p AS (SELECT DISTINCT user_id, gender, age, os FROM feed_actions
      UNION ALL
      SELECT DISTINCT user_id, gender, age, os FROM message_actions
      WHERE user_id NOT IN (SELECT user_id FROM feed_actions WHERE user_id IS NOT NULL))
SELECT DATE '2025-12-28' AS event_date, ids.user_id, p.gender, p.age, p.os,
       coalesce(f.views, 0) AS views, coalesce(f.likes, 0) AS likes,
       coalesce(s.messages_sent, 0) AS messages_sent, coalesce(s.users_sent, 0) AS users_sent,
       coalesce(r.messages_received, 0) AS messages_received, coalesce(r.users_received, 0) AS users_received
FROM ids LEFT JOIN f USING (user_id) LEFT JOIN s USING (user_id) LEFT JOIN r USING (user_id)
LEFT JOIN p ON p.user_id = ids.user_id
"""

BOTH_SERVICES_DAU_SQL = """
WITH f AS (SELECT DISTINCT CAST(time AS DATE) AS event_date, user_id FROM feed_actions),
m AS (SELECT DISTINCT CAST(time AS DATE) AS event_date, user_id FROM message_actions)
SELECT f.event_date, count(*) AS users FROM f JOIN m ON f.event_date = m.event_date AND f.user_id = m.user_id
GROUP BY f.event_date
"""

FEED_ONLY_USERS_SQL = """
SELECT (SELECT count(DISTINCT user_id) FROM feed_actions
        WHERE user_id NOT IN (SELECT user_id FROM message_actions WHERE user_id IS NOT NULL)) AS users,
       (SELECT count(DISTINCT user_id) FROM feed_actions) AS feed_users,
       (SELECT count(DISTINCT user_id) FROM message_actions) AS messenger_users
"""

PROFILE_HISTORY_SQL = """
WITH r AS (
  SELECT user_id, time, gender, age, os, source, exp_group, country, city FROM feed_actions
  UNION ALL SELECT user_id, time, gender, age, os, source, exp_group, country, city FROM message_actions),
v AS (SELECT user_id, time, unnest(['gender', 'age', 'os', 'source', 'exp_group', 'country', 'city']) AS attribute,
             unnest([CAST(gender AS VARCHAR), CAST(age AS VARCHAR), os, source, CAST(exp_group AS VARCHAR), country, city]) AS value FROM r),
c AS (SELECT *, lag(value) OVER (PARTITION BY user_id, attribute ORDER BY time, value) AS before FROM v WHERE value IS NOT NULL)
SELECT user_id, attribute, value, time AS valid_from, lead(time) OVER (PARTITION BY user_id, attribute ORDER BY time, value) AS valid_to
FROM c WHERE value IS DISTINCT FROM before
"""
