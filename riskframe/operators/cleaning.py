"""Cleaning and validation of raw event splits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from riskframe import schema
from riskframe.functions.parsing import lenient_tinyint, parse_event_time


def clean_events(df: DataFrame, split: str | None = None, time: str = schema.TIME, flag: str = "compromised") -> DataFrame:
    """Parse the event time and cast the rooted-device flag leniently; keep every row.

    Column order is preserved; with ``split`` a leading ``split`` column names
    the source table. Bad times and flag values become null, nothing is dropped.
    """
    cols = []
    for c in df.columns:
        if c == time:
            cols.append(parse_event_time(c).alias(c))
        elif c == flag:
            cols.append(lenient_tinyint(c).alias(c))
        else:
            cols.append(F.col(c))
    if split is not None:
        cols.insert(0, F.lit(split).alias("split"))
    return df.select(*cols)


def validation_failures(df: DataFrame, split: str, time: str = schema.TIME, flag: str = "compromised") -> DataFrame:
    """One row per failed check of a raw split: bad time text, bad flag text, repeated row.

    A group of k identical rows yields k - 1 ``repeated_row`` failures. The
    copies are counted per input partition first, so a very large group of
    copies is emitted by the tasks that hold it and never gathered in one task.
    """
    keys = [F.lit(split).alias("split"), F.col(schema.CUSTOMER), F.col(schema.EVENT)]
    raw_time = F.col(time)
    bad_time = df.where(raw_time.isNotNull() & parse_event_time(raw_time).isNull()).select(
        *keys, F.lit("bad_time").alias("reason"), raw_time.cast("string").alias("raw_value")
    )
    raw_flag = F.col(flag)
    bad_flag = df.where(raw_flag.isNotNull() & lenient_tinyint(raw_flag).isNull()).select(
        *keys, F.lit("bad_compromised").alias("reason"), raw_flag.cast("string").alias("raw_value")
    )
    return bad_time.unionByName(bad_flag).unionByName(repeated_rows(df, split))


def repeated_rows(df: DataFrame, split: str) -> DataFrame:
    """k - 1 rows per group of k rows equal in every column (nulls equal)."""
    cols = df.columns
    per_part = df.groupBy(*cols, F.spark_partition_id().alias("_part")).agg(F.count(F.lit(1)).alias("_k"))
    group = W.partitionBy(*[F.col(c) for c in cols])
    counted = per_part.select(
        F.col(schema.CUSTOMER),
        F.col(schema.EVENT),
        "_part",
        "_k",
        F.sum("_k").over(group).alias("_total"),
        F.min("_part").over(group).alias("_first_part"),
    ).where(F.col("_total") > 1)
    emit = F.when(F.col("_part") == F.col("_first_part"), F.col("_k") - 1).otherwise(F.col("_k"))
    return (
        counted.where(emit > 0)
        .select(
            F.lit(split).alias("split"),
            F.col(schema.CUSTOMER),
            F.col(schema.EVENT),
            F.explode(F.sequence(F.lit(1), emit.cast("int"))).alias("_copy"),
        )
        .select(
            "split",
            schema.CUSTOMER,
            schema.EVENT,
            F.lit("repeated_row").alias("reason"),
            F.lit(None).cast("string").alias("raw_value"),
        )
    )


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Stack tables with the same columns, keeping duplicates."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d)
    return out


def order_events(df: DataFrame, keys: Sequence[str] = (schema.CUSTOMER, schema.TIME, schema.EVENT)) -> DataFrame:
    """Total order for output: ascending keys, nulls first (a range-partitioned sort).

    The operators never need it; it only makes written tables easy to read.
    """
    return df.orderBy(*[F.col(k).asc_nulls_first() for k in keys])
