"""Plans stay in the JVM and never gather events into one unpartitioned window."""

import re

from pyspark.sql import functions as F

from riskframe import schema
from riskframe.operators.timeline import blocked_running_totals
from riskframe.plans import jobs


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_feature_plans_have_no_python_and_no_global_window(spark, data_root):
    raw = f"{data_root}/sf0.001"
    for job in (jobs.customer_velocity_features, jobs.trailing_window_stats_before, jobs.session_profile, jobs.burst_ratio_features):
        text = plan_text(job(spark, raw))
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
        for m in re.finditer(r"Window \[.*?\], \[(.*?)\], \[", text):
            assert m.group(1).strip() != "", "window without partition keys"


def test_fitted_lookups_are_broadcast(spark, data_root):
    text = plan_text(jobs.apply_frequency_encodings(spark, f"{data_root}/sf0.001"))
    assert text.count("BroadcastHashJoin") >= 16


def test_running_totals_shuffle_their_rows_once(spark):
    rows = spark.range(100).select((F.col("id") % 3).alias("k"), "id", F.lit(1).cast("long").alias("w"))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(blocked_running_totals(rows, "k", ["id"], ["w"], F.floor(F.col("id") / 10)))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    # The rows, their sums per block, and these sums by group and back by block.
    assert text.count("Exchange hashpartitioning") == 4


def test_the_profiling_report_attaches_labels_once(spark, data_root):
    assert "train_labels" not in plan_text(jobs.profiling_report(spark, f"{data_root}/sf0.001"))
