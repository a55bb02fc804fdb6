"""Engagement jobs: feed sessions, sliding audiences, the network of messenger users, and who is likely to leave."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from feedlens.operators import churn, network
from feedlens.operators import engagement as ops
from feedlens.plans.defaults import CHURN_WEEK
from feedlens.sources.tables import feed_actions, message_actions


def feed_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number, length and content of feed sessions by the day they begin."""
    return ops.daily_sessions(ops.feed_sessions(feed_actions(spark, tables_dir)))


def active_audience(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily, weekly and monthly active users of the feed, the messenger and the whole app."""
    return ops.active_audience(feed_actions(spark, tables_dir), message_actions(spark, tables_dir))


def messenger_network(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How closely messenger users are connected each week."""
    return network.messenger_network(message_actions(spark, tables_dir))


def churn_scores(spark: SparkSession, tables_dir: str, week: dt.date = CHURN_WEEK) -> DataFrame:
    """How likely each active feed user is to stay away next week, and whether they did."""
    return churn.churn_scores(feed_actions(spark, tables_dir), week)


FEED_SESSIONS_SQL = """
WITH o AS (SELECT *, lag(time) OVER (PARTITION BY user_id ORDER BY time) AS before FROM feed_actions),
n AS (SELECT *, sum(CASE WHEN before IS NULL OR time - before > INTERVAL 30 MINUTE THEN 1 ELSE 0 END)
               OVER (PARTITION BY user_id ORDER BY time) AS session FROM o),
s AS (SELECT user_id, session, CAST(min(time) AS DATE) AS event_date, date_diff('microsecond', min(time), max(time)) / 1e6 AS seconds,
             count(*) FILTER (WHERE action = 'view') AS views, count(*) FILTER (WHERE action = 'like') AS likes
      FROM n GROUP BY user_id, session)
SELECT event_date, count(DISTINCT user_id) AS users, count(*) AS sessions, sum(views) AS views, sum(likes) AS likes,
       avg(seconds) AS mean_seconds, quantile_cont(seconds, 0.5) AS median_seconds
FROM s GROUP BY event_date
"""

ACTIVE_AUDIENCE_SQL = """
WITH a AS (
  SELECT DISTINCT 'feed' AS service, user_id, CAST(time AS DATE) AS day FROM feed_actions
  UNION ALL SELECT DISTINCT 'messenger', user_id, CAST(time AS DATE) FROM message_actions
  UNION ALL SELECT 'app', user_id, day FROM (SELECT user_id, CAST(time AS DATE) AS day FROM feed_actions
                                             UNION SELECT user_id, CAST(time AS DATE) FROM message_actions)),
d AS (SELECT DISTINCT service, day AS event_date FROM a)
SELECT d.service, d.event_date, count(DISTINCT user_id) FILTER (WHERE a.day = d.event_date) AS dau,
       count(DISTINCT user_id) FILTER (WHERE a.day > d.event_date - 7) AS wau, count(DISTINCT user_id) AS mau,
       count(DISTINCT user_id) FILTER (WHERE a.day = d.event_date) / count(DISTINCT user_id) AS stickiness
FROM d JOIN a ON a.service = d.service AND a.day BETWEEN d.event_date - 29 AND d.event_date
GROUP BY d.service, d.event_date
"""

MESSENGER_NETWORK_SQL = """
WITH m AS (SELECT DISTINCT CAST(date_trunc('week', time) AS DATE) AS week, user_id AS s, receiver_id AS r
           FROM message_actions WHERE user_id <> receiver_id),
l AS (SELECT week, least(s, r) AS a, greatest(s, r) AS b, count(*) = 2 AS answered FROM m GROUP BY ALL),
d AS (SELECT week, u, count(*) AS d FROM (SELECT week, a AS u FROM l UNION ALL SELECT week, b FROM l) GROUP BY ALL),
u AS (SELECT week, count(*) AS users, CAST(sum(d * (d - 1) / 2) AS BIGINT) AS triples FROM d GROUP BY week),
k AS (SELECT week, count(*) AS links, count(*) FILTER (WHERE answered) AS answered FROM l GROUP BY week),
t AS (SELECT x.week, count(*) AS triangles FROM l x JOIN l y ON y.week = x.week AND y.a = x.b
      JOIN l z ON z.week = x.week AND z.a = x.a AND z.b = y.b GROUP BY x.week)
SELECT week, users, links, answered, answered / links AS reciprocity, coalesce(triangles, 0) AS triangles, triples,
       3 * coalesce(triangles, 0) / nullif(triples, 0) AS clustering
FROM u JOIN k USING (week) LEFT JOIN t USING (week)
"""
