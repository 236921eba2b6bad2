"""Job behaviour that reference SQL cannot state: schema checks, file heads, label batches."""

import pytest
from pyspark.sql import functions as F

from compare import compare, rows_of_spark
from riskframe import schema
from riskframe.functions.parsing import parse_event_time
from riskframe.plans import jobs
from riskframe.sources.tables import SchemaMismatch, read_events


def test_a_split_with_a_wrong_column_type_fails(spark, data_root, scratch):
    raw = spark.read.parquet(f"{data_root}/odd/train_events.parquet")
    raw.withColumn("event_desc", F.col("event_desc").cast("string")).write.parquet(f"{scratch}/train_events.parquet")
    with pytest.raises(SchemaMismatch):
        read_events(spark, scratch, "train_events")
    raw.drop("timezone").write.mode("overwrite").parquet(f"{scratch}/train_events.parquet")
    with pytest.raises(SchemaMismatch):
        read_events(spark, scratch, "train_events")


def test_file_heads_take_rows_in_file_name_order(spark, data_root, scratch):
    import glob
    import os

    import pyarrow as pa
    import pyarrow.parquet as pq

    folder = f"{scratch}/heads"
    for s in schema.FIT_SPLITS:
        spark.read.parquet(f"{data_root}/odd/{s}.parquet").repartition(3).write.parquet(f"{folder}/{s}.parquet")
    n = 700
    got = jobs.fit_frequencies_on_file_heads(spark, folder, n=n)
    # The expected heads, read file by file in name order with Arrow, then fitted in batch.
    subset = f"{scratch}/subset"
    os.makedirs(subset)
    for s in schema.FIT_SPLITS:
        files = sorted(glob.glob(f"{folder}/{s}.parquet/*.parquet"))
        head = pa.concat_tables([pq.read_table(f) for f in files]).slice(0, n)
        assert head.num_rows == n
        pq.write_table(head, f"{subset}/{s}.parquet")
    expected = jobs.fit_frequency_tables(spark, subset)
    assert compare(rows_of_spark(got), rows_of_spark(expected)) == []


def test_label_batches_are_idempotent_and_length_free(spark, data_root):
    raw = f"{data_root}/odd"
    once = rows_of_spark(jobs.merge_late_labels(spark, raw, batch_days=1))
    assert compare(rows_of_spark(jobs.merge_late_labels(spark, raw, batch_days=30)), once) == []
    assert compare(rows_of_spark(jobs.merge_late_labels(spark, raw, batch_days=7, repeat_each=2)), once) == []
    assert compare(rows_of_spark(jobs.attach_event_labels(spark, raw)), once) == []


def test_quarantine_holds_each_failure(spark, data_root):
    out = jobs.validate_raw_events(spark, f"{data_root}/odd")
    reasons = {r["reason"] for r in out.select("reason").distinct().collect()}
    assert reasons <= {"bad_time", "bad_compromised", "repeated_row"}
    assert out.where("reason = 'bad_time' and raw_value is null").count() == 0


def test_realtime_features_never_look_ahead(spark, data_root, scratch):
    """Dropping every event after a cutoff leaves the features of earlier events unchanged."""
    raw = f"{data_root}/odd"
    cut = f"{scratch}/cut"
    for name in (*schema.SPLITS, schema.LABELS):
        spark.read.parquet(f"{raw}/{name}.parquet").write.parquet(f"{cut}/{name}.parquet")
    cutoff = F.lit("2025-04-15 00:00:00").cast("timestamp_ntz")
    test = spark.read.parquet(f"{raw}/test_events.parquet")
    parsed = parse_event_time("event_dttm")
    test.where(parsed.isNull() | (parsed < cutoff)).write.mode("overwrite").parquet(f"{cut}/test_events.parquet")
    full = jobs.realtime_features(spark, raw).where(F.col("event_dttm") < cutoff)
    truncated = jobs.realtime_features(spark, cut).where(F.col("event_dttm") < cutoff)
    assert truncated.count() > 0
    assert compare(rows_of_spark(full), rows_of_spark(truncated)) == []
