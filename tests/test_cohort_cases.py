"""Growth accounting and retention on a two-user case, and their identities on the sample tables."""

import datetime as dt

from pyspark.sql import functions as F

from feedlens.operators import cohorts
from feedlens.plans import cohorts as jobs
from feedlens.sources.schemas import FEED_SCHEMA
from tests.tables import feed_row

WEEK = [dt.date(2025, 12, 1) + dt.timedelta(days=7 * i) for i in range(5)]


def _feed(spark):
    rows = [
        feed_row(1, "2025-12-01 10:00:00", "view"),
        feed_row(1, "2025-12-09 10:00:00", "view"),
        feed_row(1, "2025-12-23 10:00:00", "like"),
        feed_row(2, "2025-12-10 10:00:00", "view"),
    ]
    return spark.createDataFrame(rows, FEED_SCHEMA)


def test_growth_small_case(spark):
    rows = cohorts.growth_accounting(_feed(spark), dt.date(2025, 12, 24)).collect()
    got = {(r.this_week, r.status): r.num_users for r in rows}
    assert got == {
        (WEEK[0], "new"): 1,
        (WEEK[1], "new"): 1,
        (WEEK[1], "retained"): 1,
        (WEEK[2], "gone"): -2,
        (WEEK[3], "new"): 1,
    }


def test_retention_small_case(spark):
    ret = cohorts.cohort_retention(cohorts.cohort_counts(_feed(spark))).where(F.col("date_start") == WEEK[0])
    rows = sorted(ret.collect(), key=lambda r: r.date_visit)
    assert [r.retention for r in rows] == [1.0, 1.0, 1.0]
    assert [r.period for r in rows] == [0, 1, 2]
    assert [r.week_offset for r in rows] == [0, 1, 3]


def test_growth_identities_on_sample(spark, data_root):
    tables = f"{data_root}/sf0.01"
    growth = {(r.this_week, r.status): r.num_users for r in jobs.growth_accounting(spark, tables).collect()}
    active = {r.date_visit: r.n for r in jobs.user_active_weeks(spark, tables).where("service = 'feed'")
              .groupBy("date_visit").agg(F.count("*").alias("n")).collect()}
    for week, users in active.items():
        assert growth.get((week, "new"), 0) + growth.get((week, "retained"), 0) == users
        nxt = week + dt.timedelta(days=7)
        if nxt in active:
            assert growth.get((nxt, "retained"), 0) - growth.get((nxt, "gone"), 0) == users


def test_retention_first_week_is_one(spark, data_root):
    ret = jobs.cohort_retention(spark, f"{data_root}/sf0.01")
    assert ret.where("date_visit = date_start and retention != 1.0").count() == 0
    assert ret.where("retention > 1.0").count() == 0
