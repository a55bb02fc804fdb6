"""Sessions, audiences and the prior-adjusted test on small tables made up for the tests."""

import datetime as dt
import random

import numpy as np

from feedlens.operators import engagement, experiments
from feedlens.plans import engagement as jobs
from tests.tables import feed_row, message_row, write_tables


def stamp(minutes):
    return (dt.datetime(2025, 12, 1) + dt.timedelta(minutes=minutes)).isoformat(" ")


def test_sessions_cross_slices_and_midnight(spark, tmp_path):
    rows = [feed_row(1, t, a) for t, a in [
        ("2025-12-01 23:40:00", "view"), ("2025-12-02 00:10:00", "like"), ("2025-12-02 00:10:00", "like"),  # 30 minutes apart: one session
        ("2025-12-02 00:40:00.000001", "view"),  # a microsecond too late
        ("2025-12-02 09:00:00", "other"),
    ]] + [feed_row(2, "2025-12-02 09:00:00.25", "view"), feed_row(2, "2025-12-02 09:10:00", "view")]
    found = {str(r.event_date): tuple(r)[1:] for r in jobs.feed_sessions(spark, write_tables(spark, str(tmp_path), rows)).collect()}
    assert found == {"2025-12-01": (1, 1, 1, 2, 1800.0, 1800.0), "2025-12-02": (2, 3, 3, 0, 599.75 / 3, 0.0)}


def test_a_hot_account_is_summed_before_it_is_ordered(spark, tmp_path):
    r = random.Random(1)
    minutes = sorted(r.randrange(20_000) for _ in range(4000))
    rows = [feed_row(1000, stamp(m), "view") for m in minutes] + [feed_row(u, stamp(r.randrange(20_000)), "view") for u in range(1, 1000) for _ in range(8)]
    feed = spark.read.parquet(write_tables(spark, str(tmp_path), rows) + "/feed_actions.parquet")
    sessions = engagement.feed_sessions(feed)
    gaps = sum(b - a > 30 for a, b in zip(minutes, minutes[1:]))
    assert sessions.where("user_id = 1000").count() == gaps + 1
    assert sessions.selectExpr("sum(views)").first()[0] == len(rows)
    plan = sessions._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Window") < plan.rindex("partial_min")  # below the window, a partial sum per task


def test_audiences_equal_counts_of_every_window(spark, tmp_path):
    r = random.Random(2)
    feed = [feed_row(r.randrange(40), stamp(1440 * r.randrange(70)), "view") for _ in range(300)]
    messages = [message_row(r.randrange(60), 1, stamp(1440 * r.choice([3, 4, 40, 69]))) for _ in range(60)]
    days = {"feed": {(f[0], f[1].date()) for f in feed}, "messenger": {(m[0], m[2].date()) for m in messages}}
    days["app"] = days["feed"] | days["messenger"]
    expected = set()
    for service, active in days.items():
        for day in {d for _, d in active}:
            sizes = [len({u for u, d in active if 0 <= (day - d).days < n}) for n in (1, 7, 30)]
            expected.add((service, day, *sizes, sizes[0] / sizes[2]))
    assert {tuple(row) for row in jobs.active_audience(spark, write_tables(spark, str(tmp_path), feed, messages)).collect()} == expected


def test_prior_adjustment_equals_numpy(spark):
    r = np.random.default_rng(3)
    units, prior = [], []
    for group, user in [(g, u) for g in (0, 1, 2, 3) for u in range(60)]:
        views, taste = int(r.integers(1, 50)), r.random()
        units.append((group, user, int(r.binomial(views, taste)), views, 0.5))
        if user % 5:
            earlier = int(r.integers(1, 50))
            prior.append((group, user, int(r.binomial(earlier, taste)), earlier, 0.5))
    prior.append((0, 999, 5, 5, 1.0))  # not seen in the experiment
    schema = "exp_group int, user_id long, likes long, views long, ctr double"
    rows = experiments.prior_adjusted_ttest(spark.createDataFrame(units, schema), spark.createDataFrame(prior, schema), [(0, 3), (1, 2)]).collect()
    before = {p[:2]: p[2:4] for p in prior}
    assert len(rows) == 2
    for row in rows:
        control = [u for u in units if u[0] == row.control_group]
        ctr = sum(u[2] for u in control) / sum(u[3] for u in control)
        pair = [u for u in units if u[0] in (row.control_group, row.treatment_group)]
        y = np.array([u[2] - ctr * u[3] for u in pair])
        x = np.array([before.get(u[:2], (0, 0))[0] - ctr * before.get(u[:2], (0, 0))[1] for u in pair])
        theta = np.cov(x, y)[0, 1] / np.var(x, ddof=1)
        z, first = y - theta * (x - x.mean()), np.array([u[0] == row.control_group for u in pair])
        error = lambda v: v[first].var(ddof=1) / first.sum() + v[~first].var(ddof=1) / (~first).sum()
        assert (row.n_a, row.n_b) == (60, 60) and row.variance_ratio < 1
        diff = z[first].mean() - z[~first].mean()
        np.testing.assert_allclose([row.theta, row.diff, row.t, row.variance_ratio], [theta, diff, diff / error(z) ** 0.5, error(z) / error(y)], rtol=1e-9)


def test_without_earlier_rows_nothing_is_adjusted(spark):
    schema = "exp_group int, user_id long, likes long, views long, ctr double"
    units = spark.createDataFrame([(g, u, u % 3, 4, 0.0) for g in (0, 3) for u in range(9)], schema)
    row = experiments.prior_adjusted_ttest(units, units.limit(0), [(0, 3)]).first()
    assert (row.theta, row.variance_ratio, row.diff) == (0.0, 1.0, 0.0)


def test_daily_looks_raise_no_more_false_alarms(spark):
    r = np.random.default_rng(5)
    days = [dt.datetime(2025, 12, 1 + d) for d in range(5)]
    pairs = [(2 * k, 2 * k + 1) for k in range(60)]  # no pair differs
    users = [(g, u, d, float(r.random())) for g in range(120) for u in range(12) for d in days]
    rows = [(g, 100 * g + u, d, "like" if k < int(r.binomial(8, taste)) else "other") for g, u, d, taste in users for k in range(8)]
    rows += [(g, 100 * g + u, d, "view") for g, u, d, _ in users for _ in range(8)]
    feed = spark.createDataFrame(rows, "exp_group int, user_id long, time timestamp_ntz, action string")
    looks = experiments.always_valid_test(feed, pairs, days[0].date(), days[-1].date()).collect()
    assert len(looks) == 300
    alarms = {x.control_group for x in looks if x.p_value <= 0.05}
    assert len(alarms) <= 6
