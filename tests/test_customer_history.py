"""Verdict histories against brute force, with many corrections; the rows are made up for the test."""

import datetime
import random

from riskframe.operators.customer_history import _usual_novelty, value_novelty, verdict_history

START = datetime.datetime(2025, 1, 1)


def _as_known(verdicts, customer, time):
    """Number of verdicts and of frauds, and the latest fraud's time, from what was recorded before ``time``."""
    latest = {}
    for c, event, target, recorded in verdicts:
        if c == customer and recorded < time:
            latest[event] = max(latest.get(event, (datetime.datetime.min, 0)), (recorded, target))
    frauds = [recorded for recorded, target in latest.values() if target == 1]
    return len(latest), len(frauds), max(frauds, default=None)


def test_corrections_count_from_their_own_time_on(spark):
    rng = random.Random(5)

    def moment(second_parts):
        # Some times lie close together, others months apart.
        span = rng.choice([5, 3_000, 200_000, 20_000_000])
        return START + datetime.timedelta(seconds=rng.randrange(span), microseconds=rng.choice([0, 1, 500_000]) if second_parts else 0)

    verdicts = [(rng.randrange(3), rng.randrange(12), rng.randrange(2), moment(True)) for _ in range(300)]
    verdicts += verdicts[:20]
    events = [(rng.randrange(4), i, moment(False)) for i in range(400)] + [(0, 900, None), (3, 901, None)]
    labels = spark.createDataFrame(verdicts, "customer_id long, event_id long, target int, label_dttm timestamp_ntz")
    rows = spark.createDataFrame(events, "customer_id long, event_id long, event_dttm timestamp_ntz")
    got = {r["event_id"]: tuple(r)[3:] for r in verdict_history(rows, labels).collect()}
    assert got == {event: _as_known(verdicts, c, time) if time else (None, None, None) for c, event, time in events}


def test_without_verdicts_nothing_is_known(spark):
    labels = spark.createDataFrame([], "customer_id long, event_id long, target int, label_dttm timestamp_ntz")
    rows = spark.createDataFrame([(1, 1, START)], "customer_id long, event_id long, event_dttm timestamp_ntz")
    assert [tuple(r)[3:] for r in verdict_history(rows, labels).collect()] == [(0, 0, None)]
    assert verdict_history(rows.limit(0), labels).isEmpty()


def test_earlier_values_are_counted_alike_for_quiet_and_busy_customers(spark):
    rng = random.Random(3)
    # Customer 0 is busy; a few rows have no time, no value or no customer.
    rows = [(rng.choice([0, 0, 0, 1, 2, None]), i, rng.choice([None, *[START + datetime.timedelta(hours=rng.randrange(90))] * 9]), rng.choice(["a", "b", None])) for i in range(120)]
    df = spark.createDataFrame(rows, "customer_id long, event_id long, event_dttm timestamp_ntz, mcc_code string")
    got = {r["event_id"]: tuple(r)[4:] for r in value_novelty(df.where("event_id >= 40"), df, ["mcc_code"], busy=50).collect()}

    def expected(c, _, time, value):
        if c is None or time is None:
            return None, None
        before = [v for k, _, t, v in rows if k == c and t and t < time]
        return len(before), before.count(value) if value else None

    assert got == {row[1]: expected(*row) for row in rows[40:]}


def test_values_of_quiet_customers_move_once(spark):
    df = spark.range(100).selectExpr("id % 9 customer_id", "id event_id", "timestamp_ntz '2025-01-01' event_dttm", "'a' mcc_code", "'b' timezone")
    plan = _usual_novelty(df, df, ["mcc_code", "timezone"])._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1
