"""Small daily-rollup cases with known answers, built as table folders by the tests."""

import datetime as dt

from pyspark.sql import functions as F

from feedlens.plans import activity, rollup
from tests.tables import feed_row, message_row, write_tables

DAY = "2025-12-28"


def _case(spark, folder, extra_feed=()):
    feed = [
        feed_row(1, f"{DAY} 10:00:00", "view", os="iOS"),
        feed_row(1, f"{DAY} 10:05:00", "view", os="iOS"),
        feed_row(1, f"{DAY} 10:06:00", "like", os="iOS"),
        feed_row(2, f"{DAY} 11:00:00", "view", os="Android"),
        *extra_feed,
    ]
    messages = [
        message_row(1, 2, f"{DAY} 12:00:00", os="iOS"),
        message_row(1, 2, f"{DAY} 12:01:00", os="iOS"),
        message_row(1, 9, f"{DAY} 12:02:00", os="iOS"),
        message_row(0, 1, f"{DAY} 13:00:00", os="iOS"),
    ]
    return write_tables(spark, folder, feed, messages)


def _by_os(df):
    rows = df.where(F.col("dimension") == "os").collect()
    return {
        r.dimension_value: (r.views, r.likes, r.messages_received, r.messages_sent, r.users_received, r.users_sent)
        for r in rows
    }


def test_rollup_known_case(spark, tmp_path):
    tables = _case(spark, str(tmp_path / "t"))
    out = rollup.daily_dimension_rollup(spark, tables, dt.date(2025, 12, 28), str(tmp_path / "rollup"))
    assert _by_os(out) == {
        "Android": (1, 0, 2, 0, 1, 0),
        "iOS": (2, 1, 1, 4, 1, 3),
        "unknown": (0, 0, 1, 0, 1, 0),
    }
    totals = out.groupBy("dimension").agg(*[F.sum(c).alias(c) for c in ["views", "messages_sent", "users_received"]])
    assert len({tuple(r)[1:] for r in totals.collect()}) == 1


def test_user_with_two_profiles_counts_under_both(spark, tmp_path):
    tables = _case(spark, str(tmp_path / "t"), [feed_row(2, "2025-12-01 09:00:00", "view", os="iOS")])
    out = _by_os(rollup.daily_dimension_rollup(spark, tables, dt.date(2025, 12, 28), str(tmp_path / "rollup")))
    assert out["Android"][0] == 1 and out["iOS"][0] == 3


def test_rerun_replaces_the_partition(spark, tmp_path):
    tables = _case(spark, str(tmp_path / "t"))
    path = str(tmp_path / "rollup")
    first = rollup.daily_dimension_rollup(spark, tables, dt.date(2025, 12, 28), path).count()
    again = rollup.daily_dimension_rollup(spark, tables, dt.date(2025, 12, 28), path).count()
    assert first == again == rollup.read_rollup(spark, path).count()


def test_message_stats_use_zero_for_missing_side(spark, tmp_path):
    tables = _case(spark, str(tmp_path / "t"))
    rows = {r.user_id: r for r in activity.message_user_stats(spark, tables, dt.date(2025, 12, 28)).collect()}
    assert rows[9].messages_sent == 0 and rows[9].messages_received == 1
    assert rows[0].users_sent == 1 and rows[0].users_received == 0
    assert sum(r.messages_sent for r in rows.values()) == sum(r.messages_received for r in rows.values())


def test_hot_account_holding_a_third_of_rows(spark, tmp_path):
    # Invented rows: account 1000 makes more than a third of the feed rows on two OSes and receives
    # most messages; twenty other users act a little.
    feed = [feed_row(1000, f"{DAY} {h:02d}:{m:02d}:00", "view" if m % 3 else "like", os="iOS" if h % 2 else "Android")
            for h in range(24) for m in range(0, 60, 2)]
    feed += [feed_row(u, f"{DAY} {u % 24:02d}:30:00", "view", os="iOS") for u in range(1, 21) for _ in range(30)]
    messages = [message_row(u, 1000, f"{DAY} {u % 24:02d}:{k:02d}:00") for u in range(1, 21) for k in range(40)]
    messages += [message_row(1000, u, f"{DAY} 08:{u:02d}:00", os="Android") for u in range(1, 21)]
    tables = write_tables(spark, str(tmp_path / "t"), feed, messages)
    assert sum(r[0] == 1000 for r in feed) * 3 > len(feed)

    stats = {r.user_id: r for r in activity.message_user_stats(spark, tables, dt.date(2025, 12, 28)).collect()}
    assert (stats[1000].messages_received, stats[1000].users_received) == (800, 20)
    assert (stats[1000].messages_sent, stats[1000].users_sent) == (20, 20)
    assert all((stats[u].messages_sent, stats[u].users_sent, stats[u].messages_received) == (40, 1, 1) for u in range(1, 21))

    out = rollup.daily_dimension_rollup(spark, tables, dt.date(2025, 12, 28), str(tmp_path / "rollup"))
    # The hot account has two profile tuples (one per OS) and adds its counters once per profile.
    hot_views = sum(r[2] == "view" for r in feed if r[0] == 1000)
    hot_likes = sum(r[2] == "like" for r in feed if r[0] == 1000)
    for dim in ["gender", "age", "os"]:
        totals = out.where(F.col("dimension") == dim).agg(
            F.sum("views").alias("v"), F.sum("likes").alias("l"), F.sum("messages_received").alias("r")
        ).first()
        assert (totals.v, totals.l) == (2 * hot_views + 600, 2 * hot_likes)
        assert totals.r == 2 * 800 + 20
    by_os = _by_os(out)
    assert by_os["Android"][:3] == (hot_views, hot_likes, 800)
    assert by_os["iOS"][:3] == (hot_views + 600, hot_likes, 800 + 20)
