"""Segment effects, the experiment scorecard and churn scores on small tables made up for the tests."""

import datetime as dt
import random

import numpy as np

from feedlens.operators import churn, experiments, scorecards
from feedlens.sources.tables import feed_actions, message_actions
from tests.tables import feed_row, message_row, write_tables

FIRST, LAST = dt.date(2025, 12, 1), dt.date(2025, 12, 7)


def random_feed(seed, rows=1500, users=120):
    r = random.Random(seed)
    out = []
    for _ in range(rows):
        user = r.randrange(users)
        time = dt.datetime(2025, 11, 29) + dt.timedelta(minutes=r.randrange(16 * 1440))
        out.append(feed_row(user, str(time), r.choice(["view", "view", "like"]), user % 2, r.choice([None, 15, 30, 60]), r.choice(["iOS", "Android", None]), exp_group=user % 4))
    return out


def test_segment_effects_equal_a_test_of_each_segment(spark, tmp_path):
    rows = random_feed(1) + [feed_row(1, "2025-12-02 10:00:00", "like", os="Web", exp_group=1)]
    feed = feed_actions(spark, write_tables(spark, str(tmp_path), rows))
    effects = scorecards.segment_effects(feed, 1, 2, FIRST, LAST).collect()
    found = {(r.dimension, r.segment): r for r in effects}
    assert len(effects) == len(found) and {s for d, s in found if d == "age_group"} == {"14-18", "25-35", "50-60", "unknown"}
    for os in ("iOS", "Android"):
        units = experiments.experiment_user_metrics(feed.where(feed.os == os), [1, 2], FIRST, LAST)
        test = experiments.mann_whitney_u(units, 1, 2, ["ctr"], ["two-sided"]).first()
        ctr = {r.exp_group: r.ctr for r in experiments.global_ctr(units).collect()}
        row = found["os", os]
        assert (row.users_a, row.users_b) == tuple(units.where(units.exp_group == g).count() for g in (1, 2))
        np.testing.assert_allclose([row.p_value, row.ctr_a, row.ctr_b, row.diff], [test.p_value, ctr[1], ctr[2], ctr[1] - ctr[2]])
    assert tuple(found["os", "Web"])[2:] == (1, 0, None, None, None, None)


def test_scorecard_equals_plain_counts_and_holms_steps(spark, tmp_path):
    rows = [row for row in random_feed(2) if row[7] != 2]  # a treatment without users
    sent = [message_row(u, 1, f"2025-12-0{d} 12:00:00", exp_group=9) for u in range(0, 120, 3) for d in (1, 7, 8)]
    tables = write_tables(spark, str(tmp_path), rows, sent)
    units = scorecards.scorecard_units(feed_actions(spark, tables), message_actions(spark, tables), [0, 1, 2, 3], FIRST, LAST)
    for u in units.collect():
        own = [r for r in rows if r[0] == u.user_id]
        window = [r for r in own if FIRST <= r[1].date() <= LAST]
        assert u.active_days == len({r[1].date() for r in window}) and u.likes == sum(r[2] == "like" for r in window)
        assert u.returned == any(LAST < r[1].date() <= LAST + dt.timedelta(days=7) for r in own)
        assert u.messages == (0 if u.user_id % 3 else 2)
    card = scorecards.scorecard(units, [(0, 3), (1, 2)], scorecards.SCORECARD_METRICS).collect()
    assert len(card) == 12
    plain = {r.metric: r for r in experiments.welch_ttest(units, 0, 3, scorecards.SCORECARD_METRICS, ["two-sided"]).collect()}
    tested = sorted((r for r in card if r.p_value is not None), key=lambda r: r.p_value)
    highest = 0.0
    for place, row in enumerate(tested):
        assert row.control_group == 0 and abs(row.p_value - plain[row.metric].p_value) < 1e-9
        highest = max(highest, min(1.0, (len(tested) - place) * row.p_value))
        assert abs(row.p_adjusted - highest) < 1e-9
    empty = [r for r in card if r.control_group == 1]
    assert len(empty) == 6 and all((r.n_treatment, r.mean_treatment, r.p_value, r.p_adjusted) == (0, None, None, None) for r in empty)


def test_churn_scores_learn_from_the_past_alone(spark, tmp_path):
    r = random.Random(4)
    rows = []
    for user in range(600):
        habit = r.choice([0.05, 0.7])  # most users come rarely or nearly daily
        days = [d for d in range(49) if r.random() < habit]
        rows += [feed_row(user, str(dt.datetime(2025, 11, 3) + dt.timedelta(days=d)), "view", age=None) for d in days]
    week = dt.date(2025, 12, 8)
    feed = feed_actions(spark, write_tables(spark, str(tmp_path / "all"), rows))
    scores = {x.user_id: x for x in churn.churn_scores(feed, week).collect()}
    assert set(scores) == {row[0] for row in rows if 0 <= (row[1].date() - week).days < 7}
    gone = np.array([x.gone for x in scores.values()], float)
    error = np.mean((np.array([x.score for x in scores.values()]) - gone) ** 2)
    assert error < 0.7 * gone.mean() * (1 - gone.mean())
    past = feed_actions(spark, write_tables(spark, str(tmp_path / "past"), [row for row in rows if row[1].date() < week + dt.timedelta(days=7)]))
    earlier = churn.churn_scores(past, week).collect()
    assert {x.user_id: x.score for x in earlier} == {u: x.score for u, x in scores.items()} and all(x.gone for x in earlier)


def test_churn_scores_of_a_first_week(spark, tmp_path):
    tables = write_tables(spark, str(tmp_path), [feed_row(1, "2025-12-08 10:00:00", "view")])
    assert [0 < x.score < 1 for x in churn.churn_scores(feed_actions(spark, tables), dt.date(2025, 12, 8)).collect()] == [True]
