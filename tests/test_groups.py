"""Behaviour that must not depend on the number of groups, and edge values of the parsers."""

import datetime as dt
import statistics


from riskframe.functions.parsing import lenient_tinyint
from riskframe.operators.quantiles import medians_by
from riskframe.operators.target import ordered_target_encoding


def test_medians_of_many_groups(spark):
    rows = [(None if g == 99 else g, float((g * 7 + i * i) % 50)) for g in range(100) for i in range(g % 9 + 1)]
    rows += [(500, None)]
    got = {r["g"]: r["x_median"] for r in medians_by(spark.createDataFrame(rows, "g int, x double"), "g", "x").collect()}
    values: dict = {}
    for g, x in rows:
        values.setdefault(g, []).extend([] if x is None else [x])
    assert got == {g: statistics.median(x) if x else None for g, x in values.items()}


def test_number_with_line_end_is_no_flag(spark):
    df = spark.createDataFrame([("1",), ("1\n",), ("\n1",), ("-7",), ("300",)], "v string")
    assert [r[0] for r in df.select(lenient_tinyint("v")).collect()] == [1, None, None, -7, None]


def test_null_times_precede_times_before_1970(spark):
    rows = [(1, 1, dt.datetime(1969, 5, 1), 1, "a"), (1, 2, None, 0, "a")]
    df = spark.createDataFrame(rows, "customer_id long, event_id long, event_dttm timestamp_ntz, target int, mcc_code string")
    got = {r["event_id"]: r["mcc_code_ote"] for r in ordered_target_encoding(df, ["mcc_code"], alpha=1, prior=0.5).collect()}
    assert got == {2: None, 1: 0.25}
