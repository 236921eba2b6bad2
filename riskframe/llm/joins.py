"""Handling rows with large columns: picking them by a list of keys, and sending them to Python."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

BUCKETS = 1 << 20


def rows_of(rows: DataFrame, wanted: DataFrame, key: Column, wanted_key: str, condition: Column) -> DataFrame:
    """Rows for which ``wanted`` has one with an equal key (null equals null) that meets the condition.

    Keys fall into a fixed number of buckets. The buckets in use, a million numbers at most, are sent to all
    tasks, so that only rows in these are shuffled. The column names of the two tables must differ.
    """
    bucket = lambda of: F.pmod(F.xxhash64(of), F.lit(BUCKETS)).cast("int")
    used = wanted.select(bucket(F.col(wanted_key)).alias("used_bucket")).distinct()
    near = rows.join(F.broadcast(used), bucket(key) == F.col("used_bucket"), "left_semi")
    return near.join(wanted.hint("merge"), key.eqNullSafe(F.col(wanted_key)) & condition, "left_semi")


def limit_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Have Spark send Python so many rows at a time, for this session; its own default of 10,000 whole texts fills the workers' memory."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", rows)
