"""The messenger network against all triples of users. All rows are made up."""

import datetime as dt
import random
from itertools import combinations

from feedlens.plans import engagement
from tests.tables import message_row, write_tables


def test_triangles_equal_those_of_all_triples_with_a_hot_account(spark, tmp_path):
    r = random.Random(4)
    rows = [message_row(r.randrange(30), r.randrange(30), f"2025-12-0{r.randrange(1, 8)} 10:00") for _ in range(150)]
    rows += [message_row(1000, u, "2025-12-02 10:00") for u in range(300)] * 2
    rows += [message_row(5, 5, "2025-12-09 10:00"), message_row(1, 2, "2025-12-15 10:00")]
    found = {row.week: row for row in engagement.messenger_network(spark, write_tables(spark, str(tmp_path), (), rows)).collect()}
    assert set(found) == {dt.date(2025, 12, 1), dt.date(2025, 12, 15)}
    sent = {(m[0], m[1]) for m in rows if m[2] < dt.datetime(2025, 12, 8) and m[0] != m[1]}
    links = {frozenset(p) for p in sent}
    around = {u: {v for link in links if u in link for v in link - {u}} for u in set().union(*links)}
    week = found[dt.date(2025, 12, 1)]
    assert (week.users, week.links, week.answered) == (len(around), len(links), sum((b, a) in sent for a, b in sent) // 2)
    assert week.triangles == sum(frozenset(p) in links for near in around.values() for p in combinations(near, 2)) // 3 > 50
    assert week.triples == sum(len(near) * (len(near) - 1) // 2 for near in around.values())
    assert tuple(found[dt.date(2025, 12, 15)])[1:] == (2, 1, 0, 0.0, 0, 0, None)
