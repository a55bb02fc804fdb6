"""Reach from stored sketches, and drift messages that are sent once, on small tables made up for the tests."""

import datetime as dt
import os

from feedlens.plans import monitoring, reach
from feedlens.sources.schemas import FEED_SCHEMA
from feedlens.sources.sinks import read_outbox
from tests.tables import feed_row, write_tables


def exact(rows):
    users = {(r[1].date(), dimension, r[at] or "unknown", r[0]) for r in rows for dimension, at in (("os", 5), ("source", 6), ("country", 8))}
    sizes = {}
    for day, dimension, segment in {u[:3] for u in users}:
        near = [u for u in users if u[1:3] == (dimension, segment) and u[0] <= day]
        sizes[day, dimension, segment] = tuple(float(len({u[3] for u in near if (day - u[0]).days < n})) for n in (7, 30))
    return sizes


def files_under(path):
    return {f"{folder}/{name}" for folder, _, names in os.walk(path) for name in names if name.endswith(".parquet")}


def test_new_files_are_merged_into_their_days(spark, tmp_path):
    tables, state = str(tmp_path / "tables"), str(tmp_path / "reach")
    rows = [feed_row(u, str(dt.datetime(2025, 10, 1) + dt.timedelta(days=d)), "view", os=("iOS", None)[u % 2]) for u in range(20) for d in range(u, 60, 11)]
    write_tables(spark, tables, rows)

    def found():
        return {tuple(r)[:3]: tuple(r)[3:] for r in reach.segment_reach(spark, tables, state).collect()}

    assert found() == exact(rows)
    before = files_under(state)
    assert found() == exact(rows) and files_under(state) == before
    late = [feed_row(99, "2025-10-05 10:00:00", "view", os="Web"), feed_row(1, "2025-10-05 11:00:00", "like", os=None)]
    spark.createDataFrame(late, FEED_SCHEMA).coalesce(1).write.mode("append").parquet(f"{tables}/feed_actions.parquet")
    assert found() == exact(rows + late)
    changed = {f.split("event_date=")[1][:10] for f in files_under(state) - before if "event_date=" in f}
    assert changed == {"2025-10-05"}
    write_tables(spark, tables, rows[:30])
    assert found() == exact(rows[:30])


def test_a_slow_decline_is_reported_once_a_day(spark, tmp_path):
    rows = []
    for day in range(56):
        users = 20 + day % 3 - (2 if day >= 28 else 0)
        rows += [feed_row(u, str(dt.datetime(2025, 11, 3, 9) + dt.timedelta(days=day)), "view") for u in range(users)]
    tables, outbox = write_tables(spark, str(tmp_path / "tables"), rows), str(tmp_path / "outbox")
    for _ in range(2):
        scores = monitoring.drift_alerts(spark, tables, outbox_path=outbox)
        alerts = {(r.os, r.metric, str(r.event_date)) for r in scores.where("is_alert").collect()}
    assert ("iOS", "feed_users", "2025-12-28") in alerts and ("iOS", "messages", "2025-12-28") not in alerts
    assert sorted(r.message_key for r in read_outbox(spark, outbox).collect()) == sorted("|".join(("drift", *a)) for a in alerts)
    assert scores.where("metric = 'ctr'").selectExpr("count(sum_up)").first()[0] == 0  # never changed before, so no deviation is defined
