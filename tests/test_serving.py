"""Snapshots, alert budgets and later checks of the classifier; small tables are made up for the test."""

import datetime
import random

import pytest
from riskframe.operators.snapshot import latest_activity

EVENTS = "customer_id long, event_id long, event_dttm timestamp_ntz, operaton_amt double, delivery int"
NOON = datetime.datetime(2025, 4, 10, 12)
DAY = datetime.timedelta(days=1)


def test_latest_activity_counts_only_earlier_events(spark):
    rng = random.Random(5)
    rows = []
    for i in range(600):
        # Whole hours, so that many events share a time or lie exactly a day or a week apart.
        time = None if rng.random() < 0.05 else NOON + datetime.timedelta(hours=rng.randrange(-400, 30))
        rows.append((rng.randrange(40), i, time, rng.choice([None, 10.25, 0.1, -3.0]), rng.randrange(4)))
    rows += rows[:100] + [(99, 1, NOON, None, 0), (98, 1, NOON + DAY, 1.0, 0), (97, 1, None, 1.0, 0)]
    got = {r["customer_id"]: r for r in latest_activity(spark.createDataFrame(rows, EVENTS), NOON).collect()}

    timed = [r for r in rows if r[2] is not None and r[2] <= NOON]
    assert set(got) == {r[0] for r in timed} and 99 in got and not {97, 98} & set(got)
    for customer, found in got.items():
        own = [r for r in timed if r[0] == customer]
        latest = max(own, key=lambda r: (r[2], r[1], r[4]))
        assert (found["event_id"], found["event_dttm"], found["delivery"]) == (latest[1], latest[2], latest[4])
        earlier = [r for r in own if r[2] < latest[2]]
        assert found["time_diff"] == (latest[2] - max(r[2] for r in earlier)).total_seconds() if earlier else found["time_diff"] == 0
        for name, days in (("1d", 1), ("7d", 7)):
            inside = [r[3] for r in earlier if r[2] > latest[2] - days * DAY]
            amounts = [a for a in inside if a is not None]
            assert found[f"cnt_{name}"] == len(inside)
            assert found[f"sum_{name}"] == pytest.approx(sum(amounts))
            assert found[f"mean_{name}"] == (pytest.approx(sum(amounts) / len(amounts)) if amounts else None)
