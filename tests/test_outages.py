"""Outage alerts over logs that grow between runs. All rows are made up."""

import datetime as dt

from feedlens.sources.schemas import FEED_SCHEMA
from feedlens.sources.sinks import read_outbox
from feedlens.streaming.outages import stream_outage_alerts
from tests.tables import feed_row, write_tables

DAY = dt.date(2025, 12, 15)
GONE = range(40, 44)  # 10:00 to 11:00


def users_of(day, slots, n=3, os="iOS"):
    start = dt.datetime.combine(day, dt.time())
    return [feed_row(u, (start + dt.timedelta(minutes=15 * s + u)).isoformat(" "), "view", os=os) for s in slots for u in range(n)]


def test_an_outage_is_announced_once_even_if_no_rows_come(spark, tmp_path):
    path, root = f"{tmp_path}/tables", f"{tmp_path}/state"
    history = [r for n in range(1, 15) for r in users_of(DAY - dt.timedelta(days=n), range(96))]
    write_tables(spark, path, history + users_of(DAY, range(40)))

    def run(hour, minute=0):
        found = stream_outage_alerts(spark, path, root, now=dt.datetime.combine(DAY, dt.time(hour, minute)), first_day=DAY).collect()
        return [(r.service, r.started_at.hour, r.ended_at and r.ended_at.hour, r.buckets, r.fewest_users) for r in found], read_outbox(spark, f"{root}/outbox").count()

    def add(rows):
        spark.createDataFrame(rows, FEED_SCHEMA).coalesce(1).write.mode("append").parquet(f"{path}/feed_actions.parquet")

    assert run(10) == ([], 0)
    assert run(10, 15) == ([("feed", 10, None, 1, 0)], 1)  # no row came, but the bucket has closed
    assert run(10, 30) == ([("feed", 10, None, 2, 0)], 1)
    add(users_of(DAY, range(44, 48)))
    assert run(12) == ([("feed", 10, 11, 4, 0)], 1)
    add(users_of(DAY, [40, 42]))  # late rows split it: nothing new to announce
    assert run(12) == ([("feed", 10, 10, 1, 0), ("feed", 10, 11, 1, 0)], 1)
    assert run(12, 15)[1] == 2  # a new outage at noon
