"""Parquet scans of the event splits and the label table."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from riskframe import schema


class SchemaMismatch(ValueError):
    """A table lacks a required column or stores it with another type."""


def table_path(data_dir: str, name: str) -> str:
    """Location of a named table inside a folder of Parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """One scan over one or more Parquet files or folders; rows of all parts are kept."""
    if isinstance(paths, str):
        paths = [paths]
    return spark.read.parquet(*paths)


def require_columns(df: DataFrame, columns: Iterable[tuple[str, T.DataType]], what: str = "table") -> DataFrame:
    """Fail fast when a named column is missing or has another type; other columns pass through."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for name, dtype in columns:
        if name not in fields:
            problems.append(f"missing column {name}")
        elif fields[name] != dtype:
            problems.append(f"column {name} is {fields[name].simpleString()}, expected {dtype.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))
    return df


def read_events(spark: SparkSession, data_dir: str, split: str) -> DataFrame:
    """A raw event split as stored, checked against the declared raw schema."""
    df = read_table(spark, table_path(data_dir, split))
    return require_columns(df, schema.RAW_EVENT_COLUMNS, split)


def read_labels(spark: SparkSession, data_dir: str, name: str = schema.LABELS) -> DataFrame:
    """The fraud verdicts, checked against the label schema."""
    df = read_table(spark, table_path(data_dir, name))
    return require_columns(df, schema.LABEL_COLUMNS, name)
