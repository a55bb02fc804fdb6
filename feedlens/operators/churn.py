"""Scores feed users by how likely they are to stay away next week, learned from what earlier weeks led to."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.functions.columns import event_date, lit_date
from feedlens.session import ensure_checkpoint_dir

#: Active days of the week and of the four weeks before, days since the last visit, and whether the user is new.
FEATURES = ["days_0", "days_1", "days_2", "days_3", "days_4", "idle_days", "is_new"]


def past_of(days: str, week: Column) -> dict[str, Column]:
    """What ``days``, a user's set of active days, says about them at the end of the week from Monday ``week``."""

    def active(weeks_ago: int) -> Column:
        first = F.date_sub(week, 7 * weeks_ago)
        return F.size(F.filter(days, lambda d: d.between(first, F.date_add(first, 6))))

    so_far = F.filter(days, lambda d: d <= F.date_add(week, 6))
    values = [*(active(n) for n in range(5)), F.datediff(F.date_add(week, 6), F.array_max(so_far)), (F.array_min(so_far) >= week).cast("int")]
    return dict(zip(FEATURES, values, strict=True))


def churn_scores(feed: DataFrame, week: dt.date, training_weeks: int = 4) -> DataFrame:
    """Every user active in the week from Monday ``week``: the chance that they stay away in the next, and whether they did.

    The model learns from users of the ``training_weeks`` before and what they did a week later, all known by the end
    of ``week``. Users with an equal past are counted together, and there are only so many pasts; so however many
    users there are, the fit works on a small table, in a fixed order. One made-up user of each outcome keeps it defined
    when the log is short.
    """
    users = feed.where(event_date("time") <= lit_date(week + dt.timedelta(days=13))).groupBy("user_id").agg(
        F.collect_set(event_date("time")).alias("days")
    )
    weeks = F.array(*(lit_date(week - dt.timedelta(days=7 * n)) for n in range(training_weeks + 1)))
    pasts = users.select("user_id", "days", F.explode(weeks).alias("week"))
    pasts = pasts.withColumns(past_of("days", F.col("week"))).where("days_0 > 0")
    away = ~F.exists("days", lambda d: d.between(F.date_add("week", 7), F.date_add("week", 13)))
    ensure_checkpoint_dir(feed.sparkSession)
    pasts = pasts.select("user_id", "week", *FEATURES, away.alias("gone")).checkpoint()

    counts = pasts.where(F.col("week") < lit_date(week)).groupBy(*FEATURES, "gone").agg(F.count("*").cast("double").alias("users"))
    made_up = feed.sparkSession.range(2).select(*(F.lit(0).alias(f) for f in FEATURES), (F.col("id") == 1).alias("gone"), F.lit(1.0).alias("users"))
    table = counts.unionByName(made_up).withColumn("label", F.col("gone").cast("double")).coalesce(1).sortWithinPartitions(*FEATURES, "gone", "users")
    model = LogisticRegression(weightCol="users", regParam=1e-4).fit(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(table))
    odds = F.lit(float(model.intercept))
    for feature, weight in zip(FEATURES, model.coefficients, strict=True):
        odds += F.col(feature) * float(weight)
    return pasts.where(F.col("week") == lit_date(week)).select("user_id", (1 / (1 + F.exp(-odds))).alias("score"), "gone")
