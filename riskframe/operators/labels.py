"""Fraud verdicts: resolution to one per event, attachment, late-arriving batches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe import schema

KEYS = list(schema.EVENT_KEYS)


def resolve_labels(labels: DataFrame, target: str = schema.TARGET, label_time: str = schema.LABEL_TIME) -> DataFrame:
    """One verdict per (customer, event): the latest ``label_time`` wins, the larger target on ties.

    Returns the keys, ``target``, ``label_dttm``, ``n_rows`` (label rows of the
    event, repeats included) and ``conflicting`` (both 0 and 1 were given).
    The reduction is a plain aggregate, so it does not depend on row order.
    """
    latest = F.max(F.struct(F.col(label_time), F.col(target)))
    return labels.groupBy(*KEYS).agg(
        latest.alias("_v"),
        F.count(F.lit(1)).alias("n_rows"),
        (F.max((F.col(target) == 1).cast("int")) + F.max((F.col(target) == 0).cast("int")) == 2).alias("conflicting"),
    ).select(
        *KEYS,
        F.col(f"_v.{target}").alias(target),
        F.col(f"_v.{label_time}").alias(label_time),
        "n_rows",
        "conflicting",
    )


def flag_known_events(resolved: DataFrame, events: DataFrame, name: str = "has_event") -> DataFrame:
    """Adds ``has_event``: whether the (customer, event) pair occurs in ``events``."""
    known = events.select(*KEYS).distinct().withColumn(name, F.lit(True))
    return resolved.join(known, KEYS, "left").withColumn(name, F.coalesce(F.col(name), F.lit(False)))


def attach_labels(events: DataFrame, resolved: DataFrame, with_time: bool = False) -> DataFrame:
    """Left-joins the resolved verdict on (customer, event); unlabelled rows keep a null target.

    ``resolved`` has one row per key, so event rows are never multiplied.
    """
    cols = [*KEYS, schema.TARGET] + ([schema.LABEL_TIME] if with_time else [])
    right = resolved.select(*cols)
    joined = events.join(right, KEYS, "left")
    return joined.select(*events.columns, *[c for c in cols if c not in KEYS])


def upsert_labels(state: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Merges a batch of verdicts into a state table keyed by (customer, event).

    A later ``label_dttm`` replaces an earlier one and the larger target wins a
    tie, so re-applying a batch leaves the state unchanged.
    """
    cols = [*KEYS, schema.TARGET, schema.LABEL_TIME]
    rows = batch.select(*cols) if state is None else state.select(*cols).unionByName(batch.select(*cols))
    return (
        rows.groupBy(*KEYS)
        .agg(F.max(F.struct(schema.LABEL_TIME, schema.TARGET)).alias("_v"))
        .select(*KEYS, F.col(f"_v.{schema.TARGET}").alias(schema.TARGET), F.col(f"_v.{schema.LABEL_TIME}").alias(schema.LABEL_TIME))
    )


def labelled(df: DataFrame, target: str = schema.TARGET) -> DataFrame:
    """Rows with a verdict."""
    return df.where(F.col(target).isNotNull())
