"""Frequency, rarity and target encoders on small made-up tables built here."""

import os

import pytest
from pyspark.sql import functions as F

from riskframe.operators import frequency as freq
from riskframe.operators import target, timeline
from riskframe.operators.target import TargetEncoder, ordered_target_encoding


def counts_table(spark, counts):
    rows = [("t", str(i), None, c) for i, c in enumerate(counts)]
    return spark.createDataFrame(rows, "table_name string, key1 string, key2 string, freq long")


@pytest.mark.parametrize(
    "counts, threshold, rare",
    [(list(range(1, 11)), 1, 0), (list(range(1, 12)), 2, 1), ([1, 1] + [5] * 9, 1, 0), (list(range(1, 32)), 3, 2)],
)
def test_rarity_threshold_cases(spark, counts, threshold, rare):
    r = freq.rarity_thresholds(counts_table(spark, counts)).first()
    assert (r["threshold"], r["n_rare"], r["n_keys"]) == (threshold, rare, len(counts))


@pytest.mark.parametrize("counts", [list(range(1, 12)), list(range(1, 500)), [3] * 40 + [1, 2]])
def test_sketch_threshold_lands_on_the_nearest_rank(spark, counts):
    exact = freq.rarity_thresholds(counts_table(spark, counts)).first()
    approx = freq.approx_rarity_thresholds(counts_table(spark, counts), tables=["t"]).first()
    assert approx["threshold"] == exact["threshold"] and approx["n_rare"] == exact["n_rare"]


def test_fitted_counts_add_up_and_null_is_a_key(spark):
    df = spark.createDataFrame(
        [("a", 1, 0), ("a", None, 1), (None, 1, 1), ("A", 1, 2), (None, None, None)], "mcc_code string, channel_indicator_type int, hour tinyint"
    )
    tables = {"mcc_freq": ("mcc_code",), "mcc_channel_freq": ("mcc_code", "channel_indicator_type")}
    text = freq.to_text_form(freq.fit_frequencies_long(df, tables), tables)
    got = {(r["table_name"], r["key1"], r["key2"]): r["freq"] for r in text.collect()}
    assert got[("mcc_freq", "a", None)] == 2 and got[("mcc_freq", None, None)] == 2 and got[("mcc_freq", "A", None)] == 1
    assert sum(v for (t, _, _), v in got.items() if t == "mcc_freq") == 5
    assert got[("mcc_channel_freq", None, None)] == 1 and got[("mcc_channel_freq", None, "1")] == 1


def test_lookups_give_null_count_and_zero_flag_to_null_and_unseen_keys(spark):
    fitted = {"mcc_freq": spark.createDataFrame([("a", 5), ("b", 1), (None, 9)] + [(f"k{i}", 10 + i) for i in range(20)], "mcc_code string, mcc_freq long")}
    enc = freq.FrequencyEncoder.fit(spark, fitted, {"mcc_freq": ("mcc_code",)})
    ev = spark.createDataFrame([(1, "a"), (2, "b"), (3, None), (4, "zz")], "event_id long, mcc_code string")
    got = {r["event_id"]: (r["mcc_freq"], r["mcc_code_is_rare"]) for r in enc.transform(ev).collect()}
    assert got == {1: (5, 0), 2: (1, 1), 3: (None, 0), 4: (None, 0)}


def test_target_means_fall_back_to_the_prior(spark):
    train = spark.createDataFrame([("x", 1), ("x", 0), ("y", 0), (None, 1)], "mcc_code string, target int")
    te = TargetEncoder.fit(train, ["mcc_code"])
    test = spark.createDataFrame([(1, "x"), (2, "y"), (3, None), (4, "X")], "event_id long, mcc_code string")
    got = {r["event_id"]: r["mcc_code_te"] for r in te.transform(test).collect()}
    assert got == {1: 0.5, 2: 0.0, 3: 0.5, 4: 0.5}
    smooth = {r["event_id"]: r["mcc_code_te"] for r in te.transform(test, alpha=2).collect()}
    assert smooth[1] == pytest.approx((1 + 0.5 * 2) / (2 + 2))


def test_ordered_encoding_never_sees_its_own_label(spark):
    rows = [(1, i, f"2024-01-01 00:00:0{i}", "m", t) for i, t in enumerate([1, 0, 1, 1])] + [(2, 9, None, "m", 0)]
    df = spark.createDataFrame(rows, "customer_id long, event_id long, t string, mcc_code string, target int").withColumn(
        "event_dttm", F.col("t").cast("timestamp_ntz")
    )
    out = {r["event_id"]: r["mcc_code_ote"] for r in ordered_target_encoding(df, ["mcc_code"], alpha=2, prior=0.5).collect()}
    assert out[0] is None
    assert out[1] == pytest.approx((1 + 1) / (1 + 2))
    assert out[2] == pytest.approx((1 + 1) / (2 + 2))
    assert out[3] == pytest.approx((2 + 1) / (3 + 2))
    assert out[9] == pytest.approx((3 + 1) / (4 + 2))
    flipped = df.withColumn("target", F.when(F.col("event_id") == 2, 0).otherwise(F.col("target")))
    again = {r["event_id"]: r["mcc_code_ote"] for r in ordered_target_encoding(flipped, ["mcc_code"], alpha=2, prior=0.5).collect()}
    assert again[2] == out[2]


def test_null_sessions_pool_or_stay_apart(spark):
    from riskframe.operators.profiles import attach_by_key

    ev = spark.createDataFrame([(1, 10), (2, None), (3, None)], "event_id long, session_id long")
    stats = ev.groupBy("session_id").count()
    pooled = {r["event_id"]: r["count"] for r in attach_by_key(ev, stats, "session_id").collect()}
    apart = {r["event_id"]: r["count"] for r in attach_by_key(ev, stats, "session_id", pool_nulls=False).collect()}
    assert pooled == {1: 1, 2: 2, 3: 2}
    assert apart == {1: 1, 2: None, 3: None}


def test_ordered_encoding_splits_a_busy_customers_day(spark, monkeypatch):
    # One made-up customer with 5,000 events in a day, and 3,000 without a time.
    n, untimed = 5000, 3000
    rows = spark.range(n + untimed).select(
        F.lit(7).cast("long").alias("customer_id"),
        F.col("id").alias("event_id"),
        F.when(F.col("id") < n, F.expr("timestamp_ntz '2025-02-01 00:00:00' + make_dt_interval(0, 0, 0, id div 3)")).alias("event_dttm"),
        F.lit("m").alias("mcc_code"),
        (F.col("id") % 5 == 0).cast("int").alias("target"),
    )
    largest = []
    original = timeline.blocked_running_totals

    def watched(points, entity, order, weights, block, **kw):
        sizes = points.groupBy(*([entity] if isinstance(entity, str) else entity), block.alias("_b")).count()
        largest.append((points.count(), sizes.agg(F.max("count")).first()[0]))
        return original(points, entity, order, weights, block, **kw)

    monkeypatch.setattr(timeline, "blocked_running_totals", watched)
    monkeypatch.setattr(target, "blocked_running_totals", watched)
    got = {r["event_id"]: r["mcc_code_ote"] for r in ordered_target_encoding(rows, ["mcc_code"], alpha=2, prior=0.5).collect()}
    assert largest[0][0] == n + untimed and largest[0][1] <= 1024

    order = [*range(n, n + untimed), *range(n)]
    frauds = 0
    for place, event in enumerate(order):
        assert got[event] == (pytest.approx((frauds + 1) / (place + 2)) if place else None)
        frauds += event % 5 == 0


@pytest.mark.parametrize("n, expected", [(0, 0), (1, 1), (10, 10), (25, 25), (30, 30)])
def test_file_heads_open_no_file_past_the_cap(spark, scratch, n, expected):
    for i in range(3):
        spark.range(i * 10, i * 10 + 10).coalesce(1).write.parquet(f"{scratch}/part={i}")
    # Made up to fail when read: the name sorts last, and the content is no Parquet.
    os.mkdir(f"{scratch}/part=9")
    with open(f"{scratch}/part=9/broken.parquet", "w") as f:
        f.write("not a table")
    got = sorted(r["id"] for r in freq.file_heads(spark, scratch, n).collect())
    assert got == list(range(expected))
