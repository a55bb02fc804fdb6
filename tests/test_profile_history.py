"""Profile versions on rows made up for the tests, with several changes in a half hour and at the same moment."""

import datetime as dt
import random

from feedlens.operators import profile_history as history
from feedlens.plans import activity
from tests.compare import assert_same, duck
from tests.tables import feed_row, message_row, write_tables


def test_changes_within_and_across_half_hours(spark, tmp_path):
    r = random.Random(6)
    rows = {"feed": [], "messages": []}
    for _ in range(1500):
        user = r.choice([1, 1, 1, 2, 3, 4])
        time = str(dt.datetime(2025, 12, 1) + dt.timedelta(minutes=r.randrange(0, 6000, 5)))
        profile = {"os": r.choice(["iOS"] * 8 + ["Android", None, "ios "]), "age": 30 + (time > "2025-12-03"), "source": None if user == 2 else "ads"}
        if r.random() < 0.7:
            rows["feed"].append(feed_row(user, time, "view", **profile))
        else:
            rows["messages"].append(message_row(user, 9, time, **profile))
    tables = write_tables(spark, str(tmp_path), rows["feed"], rows["messages"])
    assert_same(activity.profile_history(spark, tables), duck(tables), activity.PROFILE_HISTORY_SQL)
    versions = activity.profile_history(spark, tables).where("user_id = 1 and attribute = 'age'").orderBy("valid_from").collect()
    assert [v.value for v in versions] == ["30", "31"] and versions[0].valid_to == versions[1].valid_from and versions[1].valid_to is None


def test_only_attributes_with_values_by_turns_are_put_in_order_row_by_row(spark, tmp_path, monkeypatch):
    feed = [feed_row(1, f"2025-12-0{d} 10:00:00", "view", os=os) for d, os in enumerate(["iOS", "Android", "iOS", "iOS"], 1)]
    feed += [feed_row(2, f"2025-12-0{d} 10:00:00", "view", os="iOS" if d < 3 else "Android") for d in range(1, 6)]
    feed += [feed_row(3, "2025-12-01 10:00:00", "view", os=os) for os in ("iOS", "Android")]  # at the same moment
    tables = write_tables(spark, str(tmp_path), feed, [message_row(2, 1, "2025-12-09 10:00:00", os="Android", source=None)])
    ordered, seen = history.interleaved_versions, []
    monkeypatch.setattr(history, "interleaved_versions", lambda values: seen.append(values) or ordered(values))
    assert_same(activity.profile_history(spark, tables), duck(tables), activity.PROFILE_HISTORY_SQL)
    assert {(r.user_id, r.attribute) for r in seen[0].collect()} == {(1, "os"), (3, "os")}
