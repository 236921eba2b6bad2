"""Golden edge cases and a brute-force check of the customer timeline."""

import datetime
import random

import pytest
from pyspark.sql import functions as F

from riskframe.operators.timeline import TimelineSpec, _usual_timeline, event_timeline

T0 = datetime.datetime(2024, 1, 1)
# Made-up events for the test: ties, exact boundaries, null amount, null session, null time.
EDGE = [
    # event_id, customer, session, time, amount
    (1, 1, 10, "2024-01-01 00:00:00", 100.0),
    (2, 1, 10, "2024-01-01 00:00:10", None),
    (3, 1, 10, "2024-01-01 00:05:10", 50.0),
    (4, 1, 11, "2024-01-02 00:00:00", 30.0),
    (5, 1, None, "2024-01-14 12:00:00", 20.0),
    (6, 1, 12, "2024-01-14 12:00:59", 0.0),
    (7, 2, None, "2024-01-03 08:00:00", None),
    (8, 2, 20, "2024-01-03 08:00:05", 10.0),
    (9, 2, 20, "2024-01-03 08:00:05", 40.0),
    (10, 3, 30, "2024-01-07 23:59:59", 5.0),
    (11, 3, 30, None, 7.0),
]
# event_id: time_diff, cnt_1d, sum_1d, mean_1d, cnt_7d, sum_7d, prior fast events
EXPECTED = {
    1: (0, None, None, None, None, None, None),
    2: (10, 1, 100.0, 100.0, 1, 100.0, 1),
    3: (300, 2, 100.0, 100.0, 2, 100.0, 2),
    4: (86090, 3, 150.0, 75.0, 3, 150.0, 2),
    5: (1080000, 3, 80.0, 40.0, 4, 180.0, 2),
    6: (59, 1, 20.0, 20.0, 1, 20.0, 2),
    7: (0, None, None, None, None, None, None),
    8: (5, 1, 0.0, None, 1, 0.0, 1),
    9: (0, 3, 50.0, 25.0, 3, 50.0, 2),
    10: (0, None, None, None, None, None, None),
    11: (None, None, None, None, None, None, None),
}


def edge_frame(spark):
    df = spark.createDataFrame(EDGE, "event_id long, customer_id long, session_id long, t string, operaton_amt double")
    return df.withColumn("event_dttm", F.col("t").cast("timestamp_ntz")).drop("t")


def test_previous_event_windows_on_edge_cases(spark):
    out = event_timeline(edge_frame(spark), TimelineSpec(), windows=("previous_event",), fast_flag=("fast", 60))
    got = {
        r["event_id"]: (r["time_diff"], r["cnt_1d"], r["sum_1d"], r["mean_1d"], r["cnt_7d"], r["sum_7d"], r["prior_fast"])
        for r in out.collect()
    }
    assert got == EXPECTED


def brute_force(rows, mode):
    """Plain Python over (customer, time, amount) rows: trailing counts and sums per row."""
    out = []
    for i, (c, t, a) in enumerate(rows):
        if t is None:
            out.append((i, None, None, None))
            continue
        res = []
        for p in (86400, 7 * 86400):
            lo = t - datetime.timedelta(seconds=p)
            frame = [
                r for r in rows if r[0] == c and r[1] is not None and r[1] > lo and (r[1] <= t if mode == "inclusive" else r[1] < t)
            ]
            amts = [r[2] for r in frame if r[2] is not None]
            res.append((len(frame), round(sum(amts), 2), (round(sum(amts) / len(amts), 6) if amts else None)))
        out.append((i, res[0], res[1], None))
    return out


@pytest.mark.parametrize("mode", ["inclusive", "before"])
def test_trailing_windows_match_brute_force(spark, mode):
    # Made-up random events for the test, with many same-second and boundary times.
    rng = random.Random(5)
    rows = []
    for c in range(4):
        # a burst customer with many same-second events, and sparse ones
        n = 60 if c == 0 else 15
        for _ in range(n):
            offset = rng.choice([0, 1, 5, 59, 3600, 86399, 86400, 86401, 604799, 604800]) if c == 0 else rng.randint(0, 20 * 86400)
            t = None if rng.random() < 0.05 else T0 + datetime.timedelta(seconds=offset + (rng.randint(0, 3) * 86400 if c == 0 else 0))
            amt = None if rng.random() < 0.2 else round(rng.uniform(-5, 500), 2)
            rows.append((c, t, amt))
    data = [(i, c, t, a) for i, (c, t, a) in enumerate(rows)]
    df = spark.createDataFrame(data, "event_id long, customer_id long, event_dttm timestamp_ntz, operaton_amt double")
    got = {r["event_id"]: r for r in event_timeline(df, TimelineSpec(), windows=(mode,)).collect()}
    for i, w1, w7, _ in brute_force(rows, mode):
        r = got[i]
        if w1 is None:
            assert r["cnt_1d"] is None and r["cnt_7d"] is None
            continue
        for (cnt, s, m), p in ((w1, "1d"), (w7, "7d")):
            assert r[f"cnt_{p}"] == cnt
            assert round(r[f"sum_{p}"], 2) == s
            assert (r[f"mean_{p}"] is None) == (m is None)
            if m is not None:
                assert abs(r[f"mean_{p}"] - m) < 1e-6


def test_result_does_not_depend_on_partitioning(spark):
    df = edge_frame(spark)
    a = sorted(event_timeline(df, windows=("inclusive",), fast_flag=("fast", 60)).collect())
    b = sorted(event_timeline(df.repartition(5), windows=("inclusive",), fast_flag=("fast", 60)).collect())
    assert a == b


def test_small_blocks_give_the_same_result(spark):
    df = edge_frame(spark)
    a = sorted(event_timeline(df, TimelineSpec(), windows=("previous_event",), fast_flag=("fast", 60)).collect())
    b = sorted(event_timeline(df, TimelineSpec(block_seconds=60), windows=("previous_event",), fast_flag=("fast", 60)).collect())
    assert a == b


def test_busy_customers_get_the_same_columns(spark):
    rng = random.Random(11)
    # Made-up events: customer 0 is busy, many share a second, a few have no time, amount or customer.
    rows = [
        (i, rng.choice([0, 0, 0, 1, 2, 3, None]), rng.choice([None, *[T0 + datetime.timedelta(seconds=rng.choice([5, 3_000, 90_000]) * rng.randrange(12))] * 20]), rng.choice([None, 0.1, 2.5, -7.25]))
        for i in range(150)
    ]
    df = spark.createDataFrame(rows, "event_id long, customer_id long, event_dttm timestamp_ntz, operaton_amt double")
    results = []
    for busy in (0, 40, 1_000):
        out = event_timeline(df, TimelineSpec(busy=busy), windows=("inclusive", "before", "previous_event"), fast_flag=("fast", 60))
        results.append((out.schema.simpleString(), sorted(map(tuple, out.collect()))))
    assert results[0] == results[1] == results[2]


def test_rows_of_quiet_customers_move_once(spark):
    df = edge_frame(spark).where("event_dttm is not null")
    plan = _usual_timeline(df, TimelineSpec(), ("previous_event",), ("fast", 60), lambda mode: "")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
