"""Streaming jobs over inputs that arrive as several files, with restarts."""

import os

import pytest
from pyspark.sql import functions as F

from compare import compare, rows_of_spark
from riskframe import schema
from riskframe.plans import jobs
from riskframe.streaming import jobs as stream_jobs


@pytest.fixture()
def arriving(spark, data_root, scratch):
    """The odd tables rewritten as folders of three files each, delivered one file per batch."""
    src = f"{data_root}/odd"
    folder = f"{scratch}/arriving"
    for name in (*schema.SPLITS, schema.LABELS):
        spark.read.parquet(f"{src}/{name}.parquet").repartition(3).write.parquet(f"{folder}/{name}.parquet")
    assert len([f for f in os.listdir(f"{folder}/train_events.parquet") if f.endswith(".parquet")]) == 3
    return folder


def same(a, b):
    assert compare(rows_of_spark(a), rows_of_spark(b)) == []


def test_cleaning_stream_survives_a_restart(spark, arriving, scratch):
    out = f"{scratch}/clean_out"
    first = stream_jobs.stream_clean_events(spark, arriving, out)
    again = stream_jobs.stream_clean_events(spark, arriving, out)
    same(first, again)
    same(first, jobs.clean_raw_events(spark, arriving))


def test_running_counts_equal_the_batch_fit(spark, arriving, scratch):
    out = f"{scratch}/freq_out"
    counts = stream_jobs.stream_frequency_counts(spark, arriving, out)
    same(counts, jobs.fit_frequency_tables(spark, arriving))
    same(stream_jobs.stream_frequency_counts(spark, arriving, out), counts)


def test_late_labels_and_sessions_match_batch(spark, arriving, scratch):
    same(stream_jobs.stream_attach_labels(spark, arriving, f"{scratch}/lab"), jobs.attach_event_labels(spark, arriving))
    sessions = stream_jobs.stream_session_profile(spark, arriving, f"{scratch}/sess")
    batch = jobs.session_profile(spark, arriving, split="test_events").drop("session_median_amt", "session_avg_time_diff")
    same(sessions, batch.select(*sessions.columns))


def test_velocity_stream_places_late_rows_by_time(spark, arriving, scratch):
    streamed = stream_jobs.stream_velocity_features(spark, arriving, f"{scratch}/vel")
    batch = jobs._timeline(spark, arriving, split="test_events", windows=("before",)).select(*streamed.columns)
    same(streamed, batch)


def test_the_rows_of_one_file_are_spread_over_tasks(spark, data_root, scratch, monkeypatch):
    """The history is written from sorted rows, so no task may hold a whole file."""
    write, tasks = stream_jobs.write_batch_once, []

    def watched(df, folder, batch_id, **options):
        if folder.endswith("/history"):
            tasks.append(df.select(F.spark_partition_id()).distinct().count())
        write(df, folder, batch_id, **options)

    monkeypatch.setattr(stream_jobs, "write_batch_once", watched)
    # Small partitions would be put together again.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        stream_jobs.stream_velocity_features(spark, f"{data_root}/sf0.001", f"{scratch}/spread")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert tasks == [int(spark.conf.get("spark.sql.shuffle.partitions"))]


def test_a_stop_inside_a_batch_loses_and_repeats_nothing(spark, arriving, scratch, monkeypatch):
    """The second batch stops after it has stored its history, and before its features."""
    write, out = stream_jobs.write_batch_once, f"{scratch}/stopped"

    def stopping(df, folder, batch_id, **options):
        if batch_id == 1 and folder.endswith("/features"):
            raise RuntimeError("stopped")
        write(df, folder, batch_id, **options)

    monkeypatch.setattr(stream_jobs, "write_batch_once", stopping)
    with pytest.raises(Exception, match="stopped"):
        stream_jobs.stream_velocity_features(spark, arriving, out)
    monkeypatch.undo()
    streamed = stream_jobs.stream_velocity_features(spark, arriving, out)
    same(streamed, jobs._timeline(spark, arriving, split="test_events", windows=("before",)).select(*streamed.columns))
