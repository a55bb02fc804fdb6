"""Loads taken in night by night: withdrawn, repeated and interrupted ones. All rows are made up."""

import pytest

from feedlens.plans import restatements
from feedlens.sources.schemas import FEED_LOAD_SCHEMA, MESSAGE_LOAD_SCHEMA
from tests.tables import feed_row, message_row, ts

FIRST, SECOND, THIRD = "2025-12-02 00:00", "2025-12-03 00:00", "2025-12-04 00:00"


def load(loaded_at, rows, replaces=None):
    return [(ts(loaded_at), replaces and ts(replaces), *r) for r in rows]


LOADS = [
    load(FIRST, [feed_row(1, "2025-12-01 10:00", "view"), feed_row(1, "2025-12-01 10:00", "view"), feed_row(2, "2025-12-01 11:00", "like"), feed_row(9, "2025-11-01 11:00", "view")]),
    load(SECOND, [feed_row(3, "2025-12-02 09:00", "view"), feed_row(2, "2025-12-01 23:00", "view")]),
    load(THIRD, [feed_row(1, "2025-12-03 09:00", "view")]) + load(THIRD, [feed_row(1, "2025-12-01 10:00", "view"), feed_row(2, "2025-12-01 11:00", "like")], replaces=FIRST),
]
AFTER = {
    FIRST: {("2025-11-01", 1, 1, 0, False), ("2025-12-01", 2, 2, 1, False)},
    SECOND: {("2025-11-01", 1, 1, 0, False), ("2025-12-01", 2, 3, 1, True), ("2025-12-02", 1, 1, 0, False)},
    THIRD: {("2025-12-01", 2, 2, 1, True), ("2025-12-02", 1, 1, 0, False), ("2025-12-03", 1, 1, 0, False)},
}


@pytest.fixture
def tables(spark, tmp_path):
    spark.createDataFrame(load(FIRST, [message_row(1, 2, "2025-12-01 10:00")]), MESSAGE_LOAD_SCHEMA).write.parquet(f"{tmp_path}/message_loads.parquet")

    def add(*loads):
        spark.createDataFrame(sum(loads, []), FEED_LOAD_SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_path}/feed_loads.parquet")
        return str(tmp_path)

    return add


def after_each(rows):
    out = {}
    for r in rows.where("service = 'feed'").collect():
        out.setdefault(r.loaded_at.isoformat(" ", "minutes"), set()).add((str(r.event_date), r.dau, r.views, r.likes, r.restated))
    return out


def test_each_load_restates_the_days_it_changes(spark, tmp_path, tables):
    root = f"{tmp_path}/state"
    for n, loaded_at in enumerate(AFTER):
        found = after_each(restatements.kpi_restatements(spark, tables(LOADS[n]), root))
        assert found == {t: AFTER[t] for t in list(AFTER)[: n + 1]}, loaded_at
    files = sorted(spark.read.parquet(f"{root}/feed/kpis").inputFiles())
    assert after_each(restatements.kpi_restatements(spark, str(tmp_path), root)) == AFTER
    assert sorted(spark.read.parquet(f"{root}/feed/kpis").inputFiles()) == files  # a repeated run writes nothing


def test_a_stopped_load_is_taken_in_again(spark, tmp_path, tables, monkeypatch):
    root, path = f"{tmp_path}/state", tables(*LOADS)
    steps = []

    def stop_in_the_last_load(rows, service):
        steps.append(service)
        if steps.count("feed") == 3:
            raise RuntimeError("stopped")
        return share(rows, service)

    share = restatements.load_share
    monkeypatch.setattr(restatements, "load_share", stop_in_the_last_load)
    with pytest.raises(RuntimeError, match="stopped"):
        restatements.kpi_restatements(spark, path, root)
    assert set(after_each(restatements.read_restatements(spark, root))) == {FIRST, SECOND}
    monkeypatch.undo()
    assert after_each(restatements.kpi_restatements(spark, path, root)) == AFTER
