"""Weekly cohort, retention and growth-accounting jobs over all history."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.operators import cohorts as ops
from feedlens.plans.defaults import RUN_DATE
from feedlens.session import ensure_checkpoint_dir
from feedlens.sources.tables import feed_actions, message_actions

FEED_COHORT_MAX_AGE_DAYS = 70


def first_active_week(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monday of each user's first week in the feed and, for senders, in the messenger."""
    feed = ops.first_active_week(feed_actions(spark, tables_dir)).select(F.lit("feed").alias("service"), "*")
    msgs = ops.first_active_week(message_actions(spark, tables_dir)).select(F.lit("messenger").alias("service"), "*")
    return feed.unionByName(msgs)


def user_active_weeks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct active weeks of each user in the feed and, for senders, in the messenger."""
    feed = ops.user_active_weeks(feed_actions(spark, tables_dir)).select(F.lit("feed").alias("service"), "*")
    msgs = ops.user_active_weeks(message_actions(spark, tables_dir)).select(F.lit("messenger").alias("service"), "*")
    return feed.unionByName(msgs)


def feed_cohort_counts(spark: SparkSession, tables_dir: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    """Users of each feed cohort of the last 70 days active in each week."""
    min_start = run_date - dt.timedelta(days=FEED_COHORT_MAX_AGE_DAYS)
    return ops.cohort_counts(feed_actions(spark, tables_dir), min_start)


def message_cohort_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Senders of each messenger cohort active in each week, all cohorts."""
    return ops.cohort_counts(message_actions(spark, tables_dir))


def cohort_retention(spark: SparkSession, tables_dir: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    """Weekly retention of recent feed cohorts and of all messenger cohorts."""
    feed = feed_cohort_counts(spark, tables_dir, run_date).select(F.lit("feed").alias("service"), "*")
    msgs = message_cohort_counts(spark, tables_dir).select(F.lit("messenger").alias("service"), "*")
    return ops.cohort_retention(feed.unionByName(msgs))


def retention_matrix(spark: SparkSession, tables_dir: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    """Feed retention as a cohort x calendar-week table, null where a cohort had no activity."""
    ensure_checkpoint_dir(spark)
    # A small table, saved because the pivot reads it once for its columns and once for its cells.
    retention = ops.cohort_retention(feed_cohort_counts(spark, tables_dir, run_date)).checkpoint(eager=True)
    return ops.retention_matrix(retention)


def growth_accounting(spark: SparkSession, tables_dir: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    """New, retained and gone feed users per week."""
    return ops.growth_accounting(feed_actions(spark, tables_dir), run_date)


def growth_gone(spark: SparkSession, tables_dir: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    """Feed users lost from one week to the next, as negative counts on the later week."""
    return growth_accounting(spark, tables_dir, run_date).where(F.col("status") == "gone")


def growth_new_retained(spark: SparkSession, tables_dir: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    """Each week's feed users split into new and retained."""
    return growth_accounting(spark, tables_dir, run_date).where(F.col("status") != "gone")


def weekly_uniques_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog estimate of distinct feed users per week."""
    return ops.weekly_uniques_approx(feed_actions(spark, tables_dir))


def retention_survival(spark: SparkSession, tables_dir: str, run_date: dt.date = RUN_DATE) -> DataFrame:
    """How long new feed users keep coming back, per source, with recent users counted as far as they are known."""
    return ops.retention_survival(feed_actions(spark, tables_dir), run_date)


# Reference SQL (DuckDB) for the jobs above at their default parameters.
FIRST_ACTIVE_WEEK_SQL = """
SELECT 'feed' AS service, user_id, CAST(date_trunc('week', min(CAST(time AS DATE))) AS DATE) AS date_start
FROM feed_actions GROUP BY user_id
UNION ALL
SELECT 'messenger', user_id, CAST(date_trunc('week', min(CAST(time AS DATE))) AS DATE)
FROM message_actions GROUP BY user_id
"""

USER_ACTIVE_WEEKS_SQL = """
SELECT DISTINCT 'feed' AS service, user_id, CAST(date_trunc('week', CAST(time AS DATE)) AS DATE) AS date_visit FROM feed_actions
UNION ALL
SELECT DISTINCT 'messenger', user_id, CAST(date_trunc('week', CAST(time AS DATE)) AS DATE) FROM message_actions
"""

_COHORTS = """
WITH w AS (SELECT DISTINCT user_id, CAST(date_trunc('week', CAST(time AS DATE)) AS DATE) AS wk FROM {table}),
f AS (SELECT user_id, min(wk) AS date_start FROM w GROUP BY user_id)
SELECT f.date_start, w.wk AS date_visit, count(*) AS users
FROM w JOIN f USING (user_id) {where}
GROUP BY 1, 2
"""

FEED_COHORT_COUNTS_SQL = _COHORTS.format(table="feed_actions", where="WHERE f.date_start >= DATE '2025-10-20'")
MESSAGE_COHORT_COUNTS_SQL = _COHORTS.format(table="message_actions", where="")

COHORT_RETENTION_SQL = f"""
WITH c AS (
  SELECT 'feed' AS service, * FROM ({FEED_COHORT_COUNTS_SQL})
  UNION ALL SELECT 'messenger', * FROM ({MESSAGE_COHORT_COUNTS_SQL}))
SELECT service, date_start, date_visit, users,
       max(CASE WHEN date_visit = date_start THEN users END) OVER (PARTITION BY service, date_start) AS cohort_size,
       users / max(CASE WHEN date_visit = date_start THEN users END) OVER (PARTITION BY service, date_start) AS retention,
       CAST(row_number() OVER (PARTITION BY service, date_start ORDER BY date_visit) - 1 AS INTEGER) AS period,
       CAST((date_visit - date_start) / 7 AS INTEGER) AS week_offset
FROM c
"""

GROWTH_ACCOUNTING_SQL = """
WITH w AS (SELECT DISTINCT user_id, CAST(date_trunc('week', CAST(time AS DATE)) AS DATE) AS wk FROM feed_actions),
s AS (
  SELECT a.wk AS this_week,
         CASE WHEN EXISTS (SELECT 1 FROM w b WHERE b.user_id = a.user_id AND b.wk = a.wk - 7) THEN 'retained' ELSE 'new' END AS status
  FROM w a
  UNION ALL
  SELECT a.wk + 7, 'gone' FROM w a
  WHERE NOT EXISTS (SELECT 1 FROM w b WHERE b.user_id = a.user_id AND b.wk = a.wk + 7)
    AND a.wk + 7 <= DATE '2025-12-29')
SELECT this_week, CAST(this_week - 7 AS DATE) AS previous_week,
       CASE WHEN status = 'gone' THEN -count(*) ELSE count(*) END AS num_users, status
FROM s GROUP BY this_week, status
"""

GROWTH_GONE_SQL = f"SELECT * FROM ({GROWTH_ACCOUNTING_SQL}) WHERE status = 'gone'"
GROWTH_NEW_RETAINED_SQL = f"SELECT * FROM ({GROWTH_ACCOUNTING_SQL}) WHERE status <> 'gone'"

RETENTION_SURVIVAL_SQL = """
WITH e AS (SELECT user_id, source, CAST(date_trunc('week', time) AS DATE) AS wk FROM feed_actions WHERE time < DATE '2025-12-29'),
u AS (SELECT user_id, min(wk) AS start FROM e GROUP BY user_id),
s AS (SELECT DISTINCT user_id, source FROM e WHERE source IS NOT NULL
      UNION SELECT user_id, 'unknown' FROM e GROUP BY user_id HAVING count(source) = 0),
k AS (SELECT user_id, CAST(k AS INTEGER) AS week, EXISTS (SELECT 1 FROM e WHERE e.user_id = u.user_id AND e.wk = u.start + 7 * CAST(k AS INTEGER)) AS there
      FROM u, generate_series(1, 60) g(k) WHERE u.start + 7 * CAST(k AS INTEGER) < DATE '2025-12-29'),
r AS (SELECT *, coalesce(bool_and(there) OVER (PARTITION BY user_id ORDER BY week ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), TRUE) AS at_risk FROM k),
t AS (SELECT source, week, count(*) AS at_risk, count(*) FILTER (WHERE NOT there) AS gone FROM r JOIN s USING (user_id) WHERE at_risk GROUP BY ALL),
v AS (SELECT *, product(1 - gone / at_risk) OVER w AS survival, sum(gone / nullif(at_risk * (at_risk - gone), 0)) OVER w AS spread
      FROM t WINDOW w AS (PARTITION BY source ORDER BY week))
SELECT source, week, at_risk, gone, survival, CASE WHEN survival > 0 THEN survival * sqrt(spread) END AS std_error FROM v
"""
