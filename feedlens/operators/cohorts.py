"""Weekly cohorts, retention and growth accounting.

Each user's active weeks are gathered once into a set (bounded by the number of weeks in the
history, not by activity), with map-side partial merging, so a hyperactive account costs no more
than anyone else. Cohorts, retention and growth all derive from that one per-user table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.columns import event_date, lit_date, ratio, week_monday


def user_week_sets(events: DataFrame) -> DataFrame:
    """(user_id, weeks): the distinct Mondays of weeks in which each user has rows."""
    return events.groupBy("user_id").agg(F.collect_set(week_monday(event_date("time"))).alias("weeks"))


def user_active_weeks(events: DataFrame) -> DataFrame:
    """One row per user and active week (its Monday)."""
    return events.select("user_id", week_monday(event_date("time")).alias("date_visit")).distinct()


def first_active_week(events: DataFrame) -> DataFrame:
    """Monday of each user's earliest row, over whatever history ``events`` holds."""
    return events.groupBy("user_id").agg(week_monday(F.min(event_date("time"))).alias("date_start"))


def cohort_counts(events: DataFrame, min_start: dt.date | str | None = None) -> DataFrame:
    """Distinct members of each weekly cohort active in each week.

    The cohort is the Monday of the first row over all of ``events``; pass the whole history.
    ``min_start`` keeps only cohorts starting on or after it (applied after the first week is found).
    """
    return cohort_counts_of_weeks(user_week_sets(events), min_start)


def cohort_counts_of_weeks(week_sets: DataFrame, min_start: dt.date | str | None = None) -> DataFrame:
    """``cohort_counts`` from precomputed ``user_week_sets``, so several reports can share them."""
    weeks = week_sets.select("user_id", F.array_min("weeks").alias("date_start"), "weeks")
    if min_start is not None:
        weeks = weeks.where(F.col("date_start") >= lit_date(min_start))
    visits = weeks.select("date_start", F.explode("weeks").alias("date_visit"))
    return visits.groupBy("date_start", "date_visit").agg(F.count(F.lit(1)).alias("users"))


def cohort_retention(counts: DataFrame) -> DataFrame:
    """Adds cohort_size, retention, period (observed-week index) and week_offset to cohort counts.

    The windows run over the aggregated cohort table, whose size is bounded by weeks squared.
    """
    keys = [c for c in ["service"] if c in counts.columns]
    w = Window.partitionBy(*keys, "date_start")
    ordered = w.orderBy("date_visit")
    size = F.max(F.when(F.col("date_visit") == F.col("date_start"), F.col("users"))).over(w)
    return counts.select(
        *keys,
        "date_start",
        "date_visit",
        "users",
        size.alias("cohort_size"),
    ).select(
        *keys,
        "date_start",
        "date_visit",
        "users",
        "cohort_size",
        ratio("users", "cohort_size").alias("retention"),
        (F.row_number().over(ordered) - 1).cast("int").alias("period"),
        (F.datediff("date_visit", "date_start") / 7).cast("int").alias("week_offset"),
    )


def retention_matrix(retention: DataFrame, weeks: list[dt.date] | None = None) -> DataFrame:
    """Wide retention table: one row per cohort, one column per calendar week (null if absent)."""
    grouped = retention.groupBy("date_start")
    pivoted = grouped.pivot("date_visit", weeks) if weeks is not None else grouped.pivot("date_visit")
    return pivoted.agg(F.first("retention")).orderBy("date_start")


def growth_accounting(events: DataFrame, run_date: dt.date | str) -> DataFrame:
    """New, retained and gone users per week from each user's set of active weeks.

    For an active week w: 'retained' if w-7 is active, else 'new'. If w+7 is not active and not
    after the run date's week, the user is 'gone' in w+7, counted negative.
    """
    return growth_of_weeks(user_week_sets(events), run_date)


def growth_of_weeks(week_sets: DataFrame, run_date: dt.date | str) -> DataFrame:
    """``growth_accounting`` from precomputed ``user_week_sets``, so several reports can share them."""
    current_week = week_monday(lit_date(run_date))
    rows = week_sets.select(
        F.explode(
            F.transform(
                "weeks",
                lambda w: F.array(
                    F.struct(
                        w.alias("this_week"),
                        F.when(F.array_contains("weeks", F.date_sub(w, 7)), "retained").otherwise("new").alias("status"),
                    ),
                    F.struct(
                        F.date_add(w, 7).alias("this_week"),
                        F.when(
                            ~F.array_contains("weeks", F.date_add(w, 7)) & (F.date_add(w, 7) <= current_week), "gone"
                        ).alias("status"),
                    ),
                ),
            )
        ).alias("pair")
    ).select(F.explode("pair").alias("r"))
    counted = (
        rows.where(F.col("r.status").isNotNull())
        .groupBy(F.col("r.this_week").alias("this_week"), F.col("r.status").alias("status"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return counted.select(
        "this_week",
        F.date_sub("this_week", 7).alias("previous_week"),
        F.when(F.col("status") == "gone", -F.col("n")).otherwise(F.col("n")).alias("num_users"),
        "status",
    )


def weekly_uniques_approx(events: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct users per week (relative standard deviation ``relative_sd``)."""
    return events.groupBy(week_monday(event_date("time")).alias("week")).agg(
        F.approx_count_distinct("user_id", relative_sd).cast("double").alias("approx_users")
    )


def retention_survival(events: DataFrame, run_date: dt.date | str) -> DataFrame:
    """Share of new users still active in each week after their first, per acquisition source (Kaplan-Meier).

    A user is gone in the first week without a row. Those whose next week isn't over yet leave the count there, as
    nobody knows. Users are first counted by how long they were followed, so what is multiplied has a row per source and week.
    """
    this_week = week_monday(lit_date(run_date))
    users = events.where(event_date("time") < this_week).groupBy("user_id").agg(
        F.sort_array(F.collect_set(week_monday(event_date("time")))).alias("weeks"), F.collect_set("source").alias("sources")
    )
    first = F.col("weeks")[0]
    in_a_row = F.size(F.filter("weeks", lambda w, i: w == F.date_add(first, 7 * i)))
    sources = F.when(F.size("sources") > 0, F.col("sources")).otherwise(F.array(F.lit("unknown")))
    followed = users.select(
        F.explode(sources).alias("source"), in_a_row.alias("weeks"), (F.datediff(this_week, first) / 7 - 1).cast("int").alias("known_weeks")
    )
    counts = followed.groupBy("source", "weeks", "known_weeks").agg(F.count("*").alias("users"))
    last = F.least("weeks", "known_weeks")
    weeks = counts.where(last > 0).select("source", "users", "weeks", F.explode(F.sequence(F.lit(1), last)).alias("week"))
    table = weeks.groupBy("source", "week").agg(
        F.sum("users").alias("at_risk"), F.sum(F.when(F.col("week") == F.col("weeks"), F.col("users")).otherwise(0)).alias("gone")
    )
    so_far = Window.partitionBy("source").orderBy("week")
    stay = F.col("at_risk") - F.col("gone")
    survival = table.select(
        "*", F.product(stay / F.col("at_risk")).over(so_far).alias("survival"),
        F.sum(F.try_divide(F.col("gone"), F.col("at_risk") * stay)).over(so_far).alias("spread"),
    )
    error = F.when(F.col("survival") > 0, F.col("survival") * F.sqrt("spread"))
    return survival.select("source", "week", "at_risk", "gone", "survival", error.alias("std_error"))
