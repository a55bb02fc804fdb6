"""Scheduled reports: the daily feed report and the daily app report, delivered through an outbox.

A report is a set of tables plus message rows keyed by report and run date; the outbox sink skips
keys it already holds, so rerunning a report for the same date sends nothing twice. Charts are
written as long metric series that any plotting tool can read.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedlens.operators import activity as act
from feedlens.operators import audience, cohorts
from feedlens.operators import kpis as ops
from feedlens.plans.audience import PROFILE_CROSSTABS_SQL
from feedlens.plans.cohorts import COHORT_RETENTION_SQL, FEED_COHORT_MAX_AGE_DAYS, GROWTH_ACCOUNTING_SQL
from feedlens.plans.defaults import RUN_DATE
from feedlens.plans.kpis import METRIC_SERIES_SQL
from feedlens.session import ensure_checkpoint_dir, fresh_dir
from feedlens.sources.sinks import append_outbox, read_outbox, write_csv, write_partitions
from feedlens.sources.tables import feed_actions, message_actions


def _message(key: str, kind: str, period: dt.date, text: F.Column) -> list:
    return [F.lit(key).alias("message_key"), F.lit(kind).alias("kind"), F.lit(period.isoformat()).alias("period"), text.alias("text")]


def feed_daily_report(
    spark: SparkSession, tables_dir: str, run_date: dt.date = RUN_DATE, outbox_path: str | None = None,
    series_path: str | None = None,
) -> DataFrame:
    """DAU, views, likes and CTR for the seven days before the run date.

    Side effects: one digest message for the run date in the outbox, and the per-metric daily
    series (partition run_date of the series table) for the report charts.
    """
    root = fresh_dir(spark, "feed-report") if outbox_path is None or series_path is None else None
    outbox = outbox_path or f"{root}/outbox"
    series_table = series_path or f"{root}/series"
    first, last = run_date - dt.timedelta(days=7), run_date - dt.timedelta(days=1)
    daily = ops.daily_feed_kpis(act.between_days(feed_actions(spark, tables_dir), first, last)).select(
        "event_date", "dau", "views", "likes", "ctr"
    )
    ensure_checkpoint_dir(spark)
    daily = daily.checkpoint(eager=True)  # seven rows that the digest, the series and the result share
    digest = ops.digest_text(ops.latest_day(daily))
    append_outbox(spark, digest.select(*_message(f"feed_daily_report|{run_date.isoformat()}", "report", run_date, F.col("text"))), outbox)
    series = ops.metric_series(daily, "feed", ["dau", "views", "likes", "ctr"]).withColumn("run_date", F.lit(run_date))
    write_partitions(series, series_table, "run_date")
    return daily


def feed_report_charts(
    spark: SparkSession, tables_dir: str, run_date: dt.date = RUN_DATE, series_path: str | None = None
) -> DataFrame:
    """The daily feed report's chart series, read back from the table that the report writes them to."""
    series_table = series_path or f"{fresh_dir(spark, 'feed-charts')}/series"
    feed_daily_report(spark, tables_dir, run_date, series_path=series_table)
    series = spark.read.parquet(series_table).where(F.col("run_date") == F.lit(run_date))
    return series.select("metric", "event_date", F.col("value").cast("double").alias("value"))


def app_metrics_report(
    spark: SparkSession, tables_dir: str, run_date: dt.date = RUN_DATE, outbox_path: str | None = None,
    export_path: str | None = None, series_path: str | None = None,
) -> DataFrame:
    """The daily app report: 31-day KPIs, cohort retention, growth accounting and audience slices.

    Each section becomes one outbox message keyed by run date and section; the slice counts are
    also exported as a CSV file. What the report's charts show is stored under ``series_path`` in the tables
    kpis, retention, growth and crosstabs, in partition run_date. Returns the report's outbox rows for the run date.
    """
    root = fresh_dir(spark, "app-report") if None in (outbox_path, export_path, series_path) else None
    outbox = outbox_path or f"{root}/outbox"
    export = export_path or f"{root}/slices_csv"
    series = series_path or f"{root}/series"
    feed, messages = feed_actions(spark, tables_dir), message_actions(spark, tables_dir)
    first, last = run_date - dt.timedelta(days=31), run_date - dt.timedelta(days=1)
    key = f"app_report|{run_date.isoformat()}"

    # Sections, their messages and their series share saved tables: daily KPI rows, each user's set of
    # active weeks over all history, which both cohorts and growth accounting read, and the profiles.
    ensure_checkpoint_dir(spark)
    feed_kpis = ops.daily_feed_kpis(act.between_days(feed, first, last)).checkpoint(eager=True)
    week_sets = cohorts.user_week_sets(feed).checkpoint(eager=True)
    feed_latest = ops.latest_day(feed_kpis).select(
        *_message(f"{key}|feed", "report", run_date, F.format_string(
            "Feed %s: DAU %d, likes %d, views %d, CTR %s; 31-day mean DAU %s",
            F.date_format("event_date", "dd.MM"), F.col("dau"), F.col("likes"), F.col("views"),
            F.coalesce(F.format_number("ctr", 3), F.lit("n/a")),
            F.format_number(feed_kpis.select(F.avg("dau")).scalar(), 1),
        ))
    )
    msg_kpis = ops.daily_message_kpis(act.between_days(messages, first, last)).checkpoint(eager=True)
    msg_latest = ops.latest_day(msg_kpis).select(
        *_message(f"{key}|messenger", "report", run_date, F.format_string(
            "Messenger %s: senders %d, messages %d, per sender %s",
            F.date_format("event_date", "dd.MM"), F.col("dau"), F.col("messages"), F.format_number("messages_per_user", 2),
        ))
    )
    min_start = run_date - dt.timedelta(days=FEED_COHORT_MAX_AGE_DAYS)
    counts = cohorts.cohort_counts_of_weeks(week_sets, min_start).select(F.lit("feed").alias("service"), "*").unionByName(
        cohorts.cohort_counts(messages).select(F.lit("messenger").alias("service"), "*")
    )
    retention = cohorts.cohort_retention(counts).checkpoint(eager=True)

    def retention_message(service: str, cohorts_named: str) -> DataFrame:
        second_week = retention.where((F.col("service") == service) & (F.col("week_offset") == 1))
        return second_week.agg(F.count(F.lit(1)).alias("cohorts"), F.avg("retention").alias("r1")).select(
            *_message(f"{key}|{service}_retention", "report", run_date, F.format_string(
                "%s: %d with a second week, mean week-1 retention %s",
                F.lit(cohorts_named), F.col("cohorts"), F.coalesce(F.format_number("r1", 3), F.lit("n/a")),
            ))
        )

    retention_msg = retention_message("feed", f"Feed cohorts since {min_start.isoformat()}").unionByName(
        retention_message("messenger", "All messenger cohorts")
    )
    growth = cohorts.growth_of_weeks(week_sets, run_date).checkpoint(eager=True)
    this_week = F.trunc(F.lit(run_date), "week")
    growth_msg = growth.where(F.col("this_week") == this_week).agg(
        F.coalesce(F.sum(F.when(F.col("status") == "new", F.col("num_users"))), F.lit(0)).alias("new"),
        F.coalesce(F.sum(F.when(F.col("status") == "retained", F.col("num_users"))), F.lit(0)).alias("retained"),
        F.coalesce(F.sum(F.when(F.col("status") == "gone", F.col("num_users"))), F.lit(0)).alias("gone"),
    ).select(
        *_message(f"{key}|growth", "report", run_date, F.format_string(
            "Feed users this week: %d new, %d retained, %d gone", F.col("new"), F.col("retained"), F.col("gone"),
        ))
    )
    profiles = act.distinct_profiles(feed).checkpoint(eager=True)
    slices = audience.slice_counts(profiles)
    write_csv(slices, export)
    slices_msg = slices.agg(
        F.array_join(F.sort_array(F.collect_list(F.concat_ws(": ", F.concat_ws("=", "dimension", "slice"), F.col("users").cast("string")))), ", ").alias("t")
    ).select(*_message(f"{key}|slices", "report", run_date, F.concat(F.lit("Profiles by slice: "), F.col("t"))))
    report = feed_latest.unionByName(msg_latest).unionByName(retention_msg).unionByName(growth_msg).unionByName(slices_msg)
    append_outbox(spark, report, outbox)
    kpi_series = ops.metric_series(feed_kpis, "feed", ops.FEED_KPI_METRICS).unionByName(ops.metric_series(msg_kpis, "messenger", ops.MESSAGE_KPI_METRICS))
    tables = {"kpis": kpi_series, "retention": retention, "growth": growth, "crosstabs": audience.profile_crosstabs(profiles)}
    for name, table in tables.items():
        write_partitions(table.withColumn("run_date", F.lit(run_date)), f"{series}/{name}", "run_date")
    return read_outbox(spark, outbox).where(F.col("period") == run_date.isoformat())


def app_report_series(spark: SparkSession, tables_dir: str, run_date: dt.date = RUN_DATE, series_path: str | None = None) -> DataFrame:
    """Every series behind the app report's charts in one table, read back from the tables that the report writes them to."""
    series_root = series_path or f"{fresh_dir(spark, 'app-series')}/series"
    app_metrics_report(spark, tables_dir, run_date, series_path=series_root)
    day = "yyyy-MM-dd"
    points = {
        "kpis": (F.when(F.col("service") == "feed", "feed_kpis").otherwise("message_kpis"), F.col("metric"), F.date_format("event_date", day), "value"),
        "retention": (F.concat("service", F.lit("_retention")), F.date_format("date_start", day), F.date_format("date_visit", day), "retention"),
        "growth": (F.lit("growth"), F.col("status"), F.date_format("this_week", day), "num_users"),
        "crosstabs": (F.col("crosstab"), F.col("col_value"), F.col("row_value"), "users"),
    }
    tables = [
        spark.read.parquet(f"{series_root}/{name}").where(F.col("run_date") == F.lit(run_date)).select(
            section.alias("section"), series.alias("series"), x.alias("x"), F.col(value).cast("double").alias("value")
        )
        for name, (section, series, x, value) in points.items()
    ]
    return reduce(DataFrame.unionByName, tables)


# Reference SQL (DuckDB) for the jobs above at the default run date.
FEED_DAILY_REPORT_SQL = """
SELECT CAST(time AS DATE) AS event_date, count(DISTINCT user_id) AS dau,
       count(*) FILTER (WHERE action = 'view') AS views, count(*) FILTER (WHERE action = 'like') AS likes,
       count(*) FILTER (WHERE action = 'like') / NULLIF(count(*) FILTER (WHERE action = 'view'), 0) AS ctr
FROM feed_actions WHERE CAST(time AS DATE) BETWEEN DATE '2025-12-22' AND DATE '2025-12-28'
GROUP BY 1
"""

APP_REPORT_SERIES_SQL = f"""
SELECT CASE service WHEN 'feed' THEN 'feed_kpis' ELSE 'message_kpis' END AS section, metric AS series, CAST(event_date AS VARCHAR) AS x, value
FROM ({METRIC_SERIES_SQL})
UNION ALL SELECT service || '_retention', CAST(date_start AS VARCHAR), CAST(date_visit AS VARCHAR), retention FROM ({COHORT_RETENTION_SQL})
UNION ALL SELECT 'growth', status, CAST(this_week AS VARCHAR), num_users FROM ({GROWTH_ACCOUNTING_SQL})
UNION ALL SELECT crosstab, col_value, row_value, users FROM ({PROFILE_CROSSTABS_SQL})
"""
