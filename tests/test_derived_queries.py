"""Queries without a SQL statement, checked against brute force or the checked queries they build on."""

import datetime as dt
import math
import statistics

import pyarrow.parquet as pq
import pytest

from feedlens.plans import audience, cohorts, experiments, kpis, monitoring, reports
from feedlens.plans.defaults import AA_FIRST_DAY, AA_LAST_DAY, SNAPSHOT_NOW
from tests.compare import rows_of_spark


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def scored(spark, tables):
    return monitoring.iqr_alerts(spark, tables).collect()


def _welch(a, b):
    va, vb = statistics.variance(a) / len(a), statistics.variance(b) / len(b)
    t = (statistics.mean(a) - statistics.mean(b)) / math.sqrt(va + vb)
    df = (va + vb) ** 2 / (va**2 / (len(a) - 1) + vb**2 / (len(b) - 1))
    return t, df


def _u(a, b):
    return sum((x > y) + 0.5 * (x == y) for x in a for y in b)


def _bin_counts(values, bins, lo0, hi0):
    if lo0 == hi0:
        return {1: len(values)}
    width = (hi0 - lo0) / bins
    counts = {}
    for v in values:
        k = min(math.floor((v - lo0) / width) + 1, bins)
        counts[k] = counts.get(k, 0) + 1
    return counts


def test_alert_messages_are_the_flagged_rows_once(spark, tables, scored):
    flagged = {(r.os, r.metric, r.bucket): r for r in scored if r.is_alert}
    msgs = monitoring.alert_messages(spark, tables).collect()
    assert len(msgs) == len(flagged) > 0
    assert len({m.message_key for m in msgs}) == len(msgs)
    for m in msgs:
        r = flagged[(m.os, m.metric, m.bucket)]
        assert (m.value, m.lower, m.upper) == (r.value, r.lower, r.upper)
        assert m.os in m.text and m.metric in m.text and m.bucket.strftime("%H:%M:%S") in m.text
    again = {m.message_key for m in monitoring.alert_messages(spark, tables).collect()}
    assert again == {m.message_key for m in msgs}


def test_alert_history_is_the_same_slot_series(spark, tables, scored):
    first, last = dt.date(2025, 12, 15), dt.date(2025, 12, 29)
    values = {(r.os, r.metric, r.bucket): r.value for r in monitoring.slot_values(spark, tables, first, last).collect()}
    expected = set()
    for a in (r for r in scored if r.is_alert):
        for days in range(15):
            b = a.bucket - dt.timedelta(days=days)
            if days == 0:
                expected.add((a.os, a.metric, a.bucket, b, b.strftime("%d.%m"), a.value))
            elif (a.os, a.metric, b) in values:
                expected.add((a.os, a.metric, a.bucket, b, b.strftime("%d.%m"), values[(a.os, a.metric, b)]))
    got = monitoring.alert_history(spark, tables).collect()
    assert len(got) == len(expected)
    assert {tuple(r) for r in got} == expected


def test_backtest_counts_every_coefficient(spark, tables):
    summary = {(r.coef, r.os, r.metric): r for r in monitoring.alert_backtest_summary(spark, tables).collect()}
    for coef in (1.5, 2.0, 3.0):
        rows = monitoring.iqr_alerts(spark, tables, coef=coef).collect()
        keys = {(r.os, r.metric) for r in rows}
        for os_, metric in keys:
            mine = [r for r in rows if (r.os, r.metric) == (os_, metric)]
            n = sum(r.is_alert is not None for r in mine)
            k = sum(r.is_alert is True for r in mine)
            s = summary[(coef, os_, metric)]
            assert (s.scored, s.alerts) == (n, k)
            assert s.alert_rate == (k / n if n else None)
    for (coef, os_, metric), s in summary.items():
        if coef > 1.5:
            assert s.alerts <= summary[(1.5, os_, metric)].alerts


def test_alert_run_scores_the_last_bucket_and_sends_once(spark, tables, tmp_path):
    outbox, series = str(tmp_path / "outbox"), str(tmp_path / "series")
    run = monitoring.anomaly_alert_run(spark, tables, outbox_path=outbox, series_path=series).collect()
    bucket = monitoring.last_closed_bucket(SNAPSHOT_NOW)
    day = bucket.date()
    batch = [r for r in monitoring.iqr_alerts(spark, tables, from_day=day, to_day=day).collect() if r.bucket == bucket]
    assert {tuple(r) for r in run} == {tuple(r) for r in batch}
    assert len(run) == len({(r.os, r.metric) for r in run})
    sent = spark.read.parquet(outbox).count()
    assert sent == sum(r.is_alert is True for r in run)
    monitoring.anomaly_alert_run(spark, tables, outbox_path=outbox)
    assert spark.read.parquet(outbox).count() == sent


def test_retention_matrix_is_the_pivoted_retention(spark, tables):
    from feedlens.operators import cohorts as cohort_ops

    long = cohort_ops.cohort_retention(cohorts.feed_cohort_counts(spark, tables)).collect()
    cells = {(r.date_start, r.date_visit): r.retention for r in long}
    weeks = sorted({w for _, w in cells})
    wide = cohorts.retention_matrix(spark, tables).collect()
    assert len(wide) == len({c for c, _ in cells})
    for row in wide:
        d = row.asDict()
        for w in weeks:
            assert d[str(w)] == cells.get((row.date_start, w))


def test_weekly_uniques_within_five_percent(spark, tables):
    exact = {}
    for r in pq.read_table(f"{tables}/feed_actions.parquet", columns=["user_id", "time"]).to_pylist():
        day = r["time"].date()
        week = day - dt.timedelta(days=day.weekday())
        exact.setdefault(week, set()).add(r["user_id"])
    got = {r.week: r.approx_users for r in cohorts.weekly_uniques_approx(spark, tables).collect()}
    assert set(got) == set(exact)
    for week, users in exact.items():
        assert abs(got[week] - len(users)) <= 0.05 * len(users)


def test_aa_histogram_and_verdict_follow_the_pvalues(spark, tables):
    pvalues = [r.p_value for r in experiments.aa_pvalues(spark, tables).collect()]
    assert len(pvalues) == 10_000
    present = [p for p in pvalues if p is not None]
    counts = {}
    for p in present:
        k = min(math.floor(p * 50) + 1, 50)
        counts[k] = counts.get(k, 0) + 1
    hist = experiments.aa_pvalue_histogram(spark, tables).collect()
    assert [r.bin for r in sorted(hist)] == list(range(1, 51))
    for r in hist:
        assert r["count"] == counts.get(r.bin, 0)
        assert math.isclose(r.lo, (r.bin - 1) / 50) and math.isclose(r.hi, r.bin / 50)
    (v,) = experiments.aa_split_validation(spark, tables).collect()
    rate = sum(p <= 0.05 for p in present) / len(pvalues)
    assert v.replicates == 10_000 and math.isclose(v.false_positive_rate, rate)
    assert math.isclose(v.std_error, math.sqrt(rate * (1 - rate) / 10_000))
    assert v.passed == (rate <= 0.05)
    units = [r for r in experiments.units(spark, tables, [2, 3], AA_FIRST_DAY, AA_LAST_DAY).collect() if r.ctr is not None]
    assert (v.users_a, v.users_b) == (sum(u.exp_group == 2 for u in units), sum(u.exp_group == 3 for u in units))


def test_bootstrap_histogram_bins_the_replicates(spark, tables):
    boot = [r for r in experiments.poisson_bootstrap(spark, tables).collect() if r.ctr is not None]
    lo0, hi0 = min(r.ctr for r in boot), max(r.ctr for r in boot)
    hist = experiments.bootstrap_histogram(spark, tables).collect()
    for g in (1, 2):
        counts = _bin_counts([r.ctr for r in boot if r.exp_group == g], 100, lo0, hi0)
        rows = {r.bin: r for r in hist if r.exp_group == g}
        assert sorted(rows) == list(range(1, 101))
        assert all(rows[k]["count"] == counts.get(k, 0) for k in rows)
        assert rows[1].lo == lo0 and rows[100].hi == hi0


def test_linearized_ttest_is_welch_on_linearized_likes(spark, tables):
    lin = [
        {**r.asDict(), "ctr": r.likes / r.views if r.views else None}
        for r in experiments.linearized_likes(spark, tables).collect()
    ]
    got = {(r.control_group, r.treatment_group, r.metric, r.alternative): r for r in experiments.linearized_ttest(spark, tables).collect()}
    assert len(got) == 12
    for control, treatment in [(0, 3), (1, 2)]:
        for metric in ["ctr", "linearized_likes"]:
            a = [r[metric] for r in lin if r["exp_group"] == control and r[metric] is not None]
            b = [r[metric] for r in lin if r["exp_group"] == treatment and r[metric] is not None]
            t, df = _welch(a, b)
            two, less, greater = (got[(control, treatment, metric, alt)] for alt in ["two-sided", "less", "greater"])
            assert (two.n_a, two.n_b) == (len(a), len(b))
            assert math.isclose(two.t, t, rel_tol=1e-9) and math.isclose(two.df, df, rel_tol=1e-9)
            assert math.isclose(less.p_value + greater.p_value, 1.0, abs_tol=1e-12)
            assert 0 <= two.p_value <= 1


def test_ab_ctr_test_statistics(spark, tables):
    units = experiments.experiment_user_metrics(spark, tables).collect()
    a = [u.ctr for u in units if u.exp_group == 1 and u.ctr is not None]
    b = [u.ctr for u in units if u.exp_group == 2 and u.ctr is not None]
    got = {(r.test, r.alternative): r for r in experiments.ab_ctr_test(spark, tables).collect()}
    assert len(got) == 6
    t, _ = _welch(a, b)
    u = _u(a, b)
    for alt in ["two-sided", "less", "greater"]:
        assert math.isclose(got[("welch_t", alt)].statistic, t, rel_tol=1e-9)
        assert got[("mann_whitney", alt)].statistic == u
        assert (got[("welch_t", alt)].n_a, got[("welch_t", alt)].n_b) == (len(a), len(b))


def test_export_tests_use_the_ingested_units(spark, tables):
    units = experiments.experiment_export_ingest(spark, tables).collect()
    a = [u.ctr for u in units if u.exp_group == 1 and u.ctr is not None]
    b = [u.ctr for u in units if u.exp_group == 2 and u.ctr is not None]
    got = {r.test: r for r in experiments.export_ab_tests(spark, tables).collect()}
    assert math.isclose(got["welch_t"].statistic, _welch(a, b)[0], rel_tol=1e-9)
    assert got["mann_whitney"].statistic == _u(a, b)
    assert all((r.n_a, r.n_b) == (len(a), len(b)) for r in got.values())


def test_table_profile_counts_every_column(spark, tables):
    got = {(r.table_name, r.column_name): r for r in experiments.table_profile(spark, tables).collect()}
    for name in ["feed_actions", "message_actions", "experiment_export"]:
        t = pq.read_table(f"{tables}/{name}.parquet")
        for col in t.column_names:
            key = (name, col)
            assert key in got
            assert got[key].rows == t.num_rows
            assert got[key].non_null == t.num_rows - t.column(col).null_count
    assert {k[0] for k in got} == {"feed_actions", "message_actions", "experiment_export"}


def test_latest_day_digest_is_the_last_report_day(spark, tables):
    daily = kpis.daily_feed_kpis(spark, tables, days=7).collect()
    last = max(daily, key=lambda r: r.event_date)
    (row,) = kpis.latest_day_digest(spark, tables).collect()
    assert (row.event_date, row.dau, row.views, row.likes) == (last.event_date, last.dau, last.views, last.likes)
    assert math.isclose(row.ctr, round(last.ctr, 3), abs_tol=1e-12)
    assert row.event_date.strftime("%d.%m") in row.text
    assert all(str(v) in row.text for v in (row.dau, row.views, row.likes))


def test_app_report_sends_each_section_once(spark, tables, tmp_path):
    outbox, export, series = (str(tmp_path / name) for name in ("outbox", "export", "series"))
    first = reports.app_metrics_report(spark, tables, outbox_path=outbox, export_path=export, series_path=series).collect()
    assert len(first) == len({r.message_key for r in first}) > 0
    reports.app_metrics_report(spark, tables, outbox_path=outbox, export_path=export, series_path=series)
    stored = spark.read.parquet(outbox).collect()
    assert sorted(r.message_key for r in stored) == sorted(r.message_key for r in first)
    jobs = {
        "kpis": kpis.metric_series, "retention": cohorts.cohort_retention, "growth": cohorts.growth_accounting,
        "crosstabs": audience.profile_crosstabs,
    }
    for name, job in jobs.items():
        expected = job(spark, tables)
        assert rows_of_spark(spark.read.parquet(f"{series}/{name}").select(expected.columns)) == rows_of_spark(expected)
    (exported,) = (tmp_path / "export").glob("*.csv")
    assert len(exported.read_text().splitlines()) == audience.slice_counts_export(spark, tables).count() + 1
    week_1 = [r.retention for r in cohorts.cohort_retention(spark, tables).collect() if (r.service, r.week_offset) == ("messenger", 1)]
    (text,) = [r.text for r in first if r.message_key.endswith("messenger_retention")]
    assert f"{len(week_1)} with a second week" in text and f"{statistics.mean(week_1):.3f}" in text


def test_aa_welch_ttest_on_the_whole_groups(spark, tables):
    units = experiments.units(spark, tables, [2, 3], AA_FIRST_DAY, AA_LAST_DAY).collect()
    a = [u.ctr for u in units if u.exp_group == 2 and u.ctr is not None]
    b = [u.ctr for u in units if u.exp_group == 3 and u.ctr is not None]
    t, df = _welch(a, b)
    got = {r.alternative: r for r in experiments.aa_welch_ttest(spark, tables).collect()}
    assert set(got) == {"two-sided", "less", "greater"}
    for r in got.values():
        assert (r.metric, r.n_a, r.n_b) == ("ctr", len(a), len(b))
        assert math.isclose(r.t, t, rel_tol=1e-9) and math.isclose(r.df, df, rel_tol=1e-9)
    assert math.isclose(got["less"].p_value + got["greater"].p_value, 1.0, abs_tol=1e-12)
