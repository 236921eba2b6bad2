import datetime

import pytest
from pyspark.sql import functions as F

from riskframe.functions.parsing import epoch_seconds, lenient_tinyint, parse_event_time, weekday_of
from riskframe.operators.reports import nearest_rank


def one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize(
    "text, expected",
    [
        ("2024-01-01 10:00:00", datetime.datetime(2024, 1, 1, 10, 0, 0)),
        ("2025-02-01T01:16:38", datetime.datetime(2025, 2, 1, 1, 16, 38)),
        (" 2025-02-01 08:20:36  ", datetime.datetime(2025, 2, 1, 8, 20, 36)),
        ("junk", None),
        ("", None),
        ("N/A", None),
        ("null", None),
        ("31.01.2025 10:15", None),
        ("2025-02-30 12:00:00", None),
        ("2024", None),
        ("2025-02-01 24:00:00", None),
        (None, None),
    ],
)
def test_time_parse_is_strict_and_lenient_about_failure(spark, text, expected):
    assert one(spark, parse_event_time, text) == expected


@pytest.mark.parametrize(
    "text, expected",
    [("1", 1), ("0", 0), ("1.0", None), ("300", None), ("x", None), ("true", None), ("-", None), ("", None), (" 1", None), ("-128", -128), ("+5", 5), (None, None)],
)
def test_lenient_flag_cast(spark, text, expected):
    assert one(spark, lenient_tinyint, text) == expected


def test_gap_truncates_after_subtracting(spark):
    df = spark.createDataFrame(
        [(datetime.datetime(2024, 1, 1, 0, 0, 0, 900000), datetime.datetime(2024, 1, 1, 0, 0, 10, 100000))], "a timestamp_ntz, b timestamp_ntz"
    )
    assert df.select((F.col("b") - F.col("a")).cast("long").alias("d")).first()["d"] == 9


def test_seconds_ignore_the_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        df = spark.createDataFrame(
            [(datetime.datetime(2024, 3, 10, 1, 59, 0), datetime.datetime(2024, 3, 10, 2, 30, 0))], "a timestamp_ntz, b timestamp_ntz"
        )
        r = df.select((epoch_seconds("b") - epoch_seconds("a")).alias("d")).first()["d"]
        assert r == 1860
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_weekday_starts_on_monday(spark):
    monday = datetime.datetime(2024, 1, 1, 12, 0, 0)
    sunday = datetime.datetime(2024, 1, 7, 12, 0, 0)
    assert one(spark, weekday_of, monday, "timestamp_ntz") == 1
    assert one(spark, weekday_of, sunday, "timestamp_ntz") == 7


@pytest.mark.parametrize("n, q, pos", [(10, "0.05", 0), (11, "0.05", 1), (31, "0.05", 2), (4, "0.5", 2), (5, "0.25", 1), (1, "0.75", 0)])
def test_nearest_rank_position(n, q, pos):
    assert nearest_rank(n, q) == pos


def test_distributed_selection_matches_sorting(spark):
    import random

    from riskframe.operators import quantiles

    # Made-up amounts for the test: clustered, spread out and repeated values.
    rng = random.Random(3)
    values = [round(rng.choice([rng.uniform(0, 10), rng.uniform(1e6, 1e9), 5.0]), 2) for _ in range(3000)] + [None] * 7
    df = spark.createDataFrame([(v,) for v in values], "x double")
    clean = sorted(v for v in values if v is not None)
    ranks = [0, 1, 749, 1500, 2998, 2999]
    got = quantiles.nth_values(df, "x", ranks, buckets=16)
    assert got == {r: clean[r] for r in ranks}
    n, med = quantiles.exact_median(df, "x")
    assert n == 3000 and med == (clean[1499] + clean[1500]) / 2


def test_shuffle_sizing_grows_with_input(spark):
    from riskframe.session import size_for_input

    keys = [
        "spark.sql.shuffle.partitions",
        "spark.sql.adaptive.enabled",
        "spark.sql.adaptive.coalescePartitions.enabled",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes",
        "spark.sql.adaptive.skewJoin.enabled",
        "spark.sql.files.maxPartitionBytes",
    ]
    before = {k: spark.conf.get(k, None) for k in keys}
    try:
        small = size_for_input(spark, 10 << 20)
        assert set(small) == set(keys)
        big = size_for_input(spark, 100 << 40)
        assert small["spark.sql.shuffle.partitions"] == "200"
        assert int(big["spark.sql.shuffle.partitions"]) == (100 << 40) // (256 << 20)
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
