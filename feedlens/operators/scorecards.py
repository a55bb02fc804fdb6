"""What an experiment changed: its effect in every audience segment, and on many metrics at once."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.functions.columns import age_group, count_action, event_date, gender_label, lit_date, null_as_unknown, ratio
from feedlens.functions.stats import t_pvalue
from feedlens.operators.experiments import long_metrics, mann_whitney_u, welch_columns
from feedlens.session import ensure_checkpoint_dir

SCORECARD_METRICS = ["likes", "views", "ctr", "active_days", "messages", "returned"]


def in_window(events: DataFrame, first_day: dt.date, last_day: dt.date) -> DataFrame:
    return events.where(event_date("time").between(lit_date(first_day), lit_date(last_day)))


def segment_effects(feed: DataFrame, a: int, b: int, first_day: dt.date, last_day: dt.date) -> DataFrame:
    """CTR of groups ``a`` and ``b`` in every segment of five dimensions, with a rank test of the users' CTRs.

    Rows are first added up per user and profile, so what is copied for the five dimensions grows with users, not with
    rows. Age groups have the edges of all of ``feed``.
    """
    youngest, oldest = (feed.select(f("age")).scalar() for f in (F.min, F.max))
    profiles = in_window(feed, first_day, last_day).where(F.col("exp_group").isin(a, b)).groupBy(
        "exp_group", "user_id", "gender", "country", "age", "os", "source"
    ).agg(count_action("like").alias("likes"), count_action("view").alias("views"))
    labelled = profiles.select(
        "exp_group", "user_id", "likes", "views", gender_label("gender").alias("gender"), null_as_unknown("country").alias("country"),
        null_as_unknown(age_group("age", youngest, oldest)).alias("age_group"), null_as_unknown("os").alias("os"), null_as_unknown("source").alias("source"),
    )
    segments = labelled.unpivot(
        ["exp_group", "user_id", "likes", "views"], ["gender", "country", "age_group", "os", "source"], "dimension", "segment"
    )
    keys = ["dimension", "segment"]
    units = segments.groupBy(*keys, "exp_group", "user_id").agg(F.sum("likes").alias("likes"), F.sum("views").alias("views"))
    ensure_checkpoint_dir(feed.sparkSession)
    units = units.withColumn("ctr", ratio("likes", "views")).checkpoint()

    def total(column: str, group: int) -> Column:
        return F.sum(F.when(F.col("exp_group") == group, F.col(column)))

    sums = units.groupBy(*keys).agg(
        *(F.count_if(F.col("exp_group") == g).alias(f"users_{side}") for side, g in (("a", a), ("b", b))),
        *(ratio(total("likes", g), total("views", g)).alias(f"ctr_{side}") for side, g in (("a", a), ("b", b))),
    )
    tests = mann_whitney_u(units, a, b, ["ctr"], ["two-sided"], keys).select(*keys, "p_value")
    return sums.join(tests, keys, "left").select(
        *keys, "users_a", "users_b", "ctr_a", "ctr_b", (F.col("ctr_a") - F.col("ctr_b")).alias("diff"), "p_value"
    )


def scorecard_units(feed: DataFrame, messages: DataFrame, groups: list[int], first_day: dt.date, last_day: dt.date, return_days: int = 7) -> DataFrame:
    """What each user of an experiment did in its window, and whether they came back in the ``return_days`` after it."""
    day = event_date("time").alias("day")
    days = in_window(feed, first_day, last_day).where(F.col("exp_group").isin(groups)).groupBy("exp_group", "user_id", day).agg(
        count_action("like").alias("likes"), count_action("view").alias("views")
    )
    units = days.groupBy("exp_group", "user_id").agg(F.sum("likes").alias("likes"), F.sum("views").alias("views"), F.count("*").alias("active_days"))
    sent = in_window(messages, first_day, last_day).groupBy("user_id").agg(F.count("*").alias("messages"))
    after = in_window(feed, last_day + dt.timedelta(days=1), last_day + dt.timedelta(days=return_days))
    back = after.select("user_id", F.lit(1).alias("returned")).distinct()
    return units.join(sent, "user_id", "left").join(back, "user_id", "left").select(
        "exp_group", "user_id", "likes", "views", ratio("likes", "views").alias("ctr"), "active_days",
        F.coalesce("messages", F.lit(0)).alias("messages"), F.coalesce("returned", F.lit(0)).alias("returned"),
    )


def scorecard(units: DataFrame, pairs: list[tuple[int, int]], metrics: list[str]) -> DataFrame:
    """Welch tests of every metric for each (control, treatment) pair, corrected for their number by Holm's method.

    The more metrics a scorecard has, the likelier one looks changed by chance; corrected p-values keep the chance
    of any such error at the level of a single test. The tests work on one row per group and metric.
    """
    moments = long_metrics(units, metrics).groupBy("exp_group", "metric").agg(
        F.count("value").alias("n"), F.avg("value").alias("mean"), F.var_samp("value").alias("var")
    )
    tests = units.sparkSession.createDataFrame([(a, b, m) for a, b in pairs for m in metrics], "control_group int, treatment_group int, metric string")
    ensure_checkpoint_dir(units.sparkSession)
    moments = moments.checkpoint()
    for side, group in (("control", "control_group"), ("treatment", "treatment_group")):
        columns = [F.col(c).alias(f"{c}_{side}") for c in ("mean", "var")]
        own = moments.select(F.col("exp_group").alias(group), "metric", F.col("n").alias(f"n_{side}"), *columns)
        tests = tests.join(F.broadcast(own), [group, "metric"], "left").fillna(0, [f"n_{side}"])
    t, df = welch_columns(*(F.col(f"{c}_{side}") for side in ("control", "treatment") for c in ("n", "mean", "var")))
    tested = tests.select("*", t.alias("t"), df.alias("df")).withColumn("p_value", t_pvalue(F.col("t"), F.col("df"), F.lit("two-sided")))
    known = Window.partitionBy(F.col("p_value").isNotNull())
    ascending = known.orderBy("p_value", "control_group", "treatment_group", "metric")
    still_open = F.count("*").over(known) - F.row_number().over(ascending) + 1
    ranked = tested.withColumn("share", F.when(F.col("p_value").isNotNull(), F.least(F.lit(1.0), still_open * F.col("p_value"))))
    return ranked.select(
        "control_group", "treatment_group", "metric", "n_control", "n_treatment", "mean_control", "mean_treatment", "p_value",
        F.max("share").over(ascending).alias("p_adjusted"),
    )
