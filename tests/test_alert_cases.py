"""Seasonal IQR scoring: bounds, strictness, missing buckets, empty baselines and the midnight run."""

import datetime as dt

import pytest

from feedlens.operators import monitoring as ops
from feedlens.plans import monitoring
from feedlens.plans.monitoring import last_closed_bucket
from tests.compare import rows_of_spark

SLOT = dt.time(6, 0)
SCORED = dt.datetime(2025, 12, 15, 6, 0)


def _values(spark, baseline, current=None, metric="views"):
    rows = [("iOS", dt.datetime.combine(dt.date(2025, 12, 1) + dt.timedelta(days=i), SLOT), metric, float(v))
            for i, v in enumerate(baseline)]
    if current is not None:
        rows.append(("iOS", SCORED, metric, float(current)))
    return spark.createDataFrame(rows, "os string, bucket timestamp_ntz, metric string, value double")


def _score(spark, values, coef=1.5):
    grid = ops.bucket_grid(spark.createDataFrame([("iOS",)], "os string"), SCORED, SCORED)
    return {r.metric: r for r in ops.score_buckets(values, grid, coef).collect()}


@pytest.mark.parametrize("value,alert", [(20.5, False), (21.0, True), (-5.5, False), (-6.0, True)])
def test_bounds_are_strict(spark, value, alert):
    row = _score(spark, _values(spark, range(1, 15), value))["views"]
    assert (row.lower, row.upper) == (-5.5, 20.5)
    assert row.is_alert is alert


def test_missing_bucket_counts_as_zero(spark):
    row = _score(spark, _values(spark, [100] * 14))["views"]
    assert row.value == 0.0 and row.is_alert is True


def test_no_baseline_gives_null_verdict(spark):
    rows = _score(spark, _values(spark, [], 5))
    assert rows["views"].is_alert is None and rows["ctr"].value is None


def test_midnight_run_scores_the_previous_day():
    assert last_closed_bucket(dt.datetime(2025, 12, 29, 0, 0)) == dt.datetime(2025, 12, 28, 23, 45)
    assert last_closed_bucket(dt.datetime(2025, 12, 29, 12, 7, 30)) == dt.datetime(2025, 12, 29, 11, 45)


def test_no_bucket_has_closed_just_after_midnight(spark, data_root):
    import datetime as dt

    from feedlens.plans import monitoring

    day, now = dt.date(2025, 12, 20), dt.datetime(2025, 12, 20, 0, 10)
    for job in (monitoring.iqr_alerts, monitoring.alert_messages, monitoring.alert_history, monitoring.alert_backtest_summary):
        assert job(spark, f"{data_root}/sf0.001", from_day=day, to_day=day, now=now).count() == 0


def test_alert_run_in_an_outage_agrees_with_scoring_all_buckets(spark, data_root, tmp_path):
    import datetime as dt

    from feedlens.plans import monitoring

    tables, outbox, series = f"{data_root}/sf0.01", str(tmp_path / "outbox"), str(tmp_path / "series")
    rows = monitoring.anomaly_alert_run(spark, tables, monitoring.OUTAGE_NOW, outbox_path=outbox, series_path=series)
    day = dt.date(2025, 12, 27)
    every = monitoring.iqr_alerts(spark, tables, day, day, dt.datetime(2025, 12, 27, 15)).where("bucket = TIMESTAMP_NTZ'2025-12-27 14:45:00'")
    assert sorted(map(str, rows.collect())) == sorted(map(str, every.collect()))
    assert rows.where("os = 'iOS' AND metric = 'views' AND is_alert").count() == 1
    sent = spark.read.parquet(outbox).count()
    monitoring.alert_run_outage(spark, tables, outbox)
    assert spark.read.parquet(outbox).count() == sent == rows.where("is_alert").count()
    history = monitoring.alert_history(spark, tables, day, day, dt.datetime(2025, 12, 27, 15)).where("alert_bucket = TIMESTAMP_NTZ'2025-12-27 14:45:00'")
    assert rows_of_spark(spark.read.parquet(series).select(history.columns)) == rows_of_spark(history)


def test_alert_run_series_ends_with_the_values_of_the_run(spark, data_root):
    now = dt.datetime(2025, 12, 27, 15)
    run = {(r.os, r.metric): r.value for r in monitoring.anomaly_alert_run(spark, f"{data_root}/sf0.01", now).collect()}
    series = monitoring.alert_run_series(spark, f"{data_root}/sf0.01", now).collect()
    assert {(r.os, r.metric): r.value for r in series if r.is_current} == run
    assert all(r.bucket.time() == dt.time(14, 45) for r in series)
