"""Customer and session profiles, amount scores, device flags and gap statistics.

Profiles are grouped aggregates (with map-side partial aggregation) joined
back to the events. The pooled null session, which collects the session-less
events of every customer, is attached by a broadcast of its single result row
so that those events are never shuffled to one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe import schema
from riskframe.functions.parsing import epoch_seconds, exact_amount, lenient_tinyint
from riskframe.operators.quantiles import exact_median
from riskframe.session import cut_lineage

EPS = 1e-6


def filled_amount(c: str = schema.AMOUNT) -> Column:
    return F.coalesce(F.col(c), F.lit(0.0))


def exact_sum(c: Column, scale: int = 2) -> Column:
    """Sum of an amount in decimal, as double: exact and independent of row order."""
    return F.sum(exact_amount(c, scale)).cast("double")


def exact_mean(c: Column, scale: int = 2) -> Column:
    return exact_sum(c, scale) / F.count(c)


def amount_profile_aggs(amount: str = schema.AMOUNT, prefix: str = "") -> list[Column]:
    """Row count and mean, sample deviation and maximum of the amount with nulls as 0."""
    amt = filled_amount(amount)
    return [
        F.count(F.lit(1)).alias(f"{prefix}num_events"),
        exact_mean(amt).alias(f"{prefix}mean_amt"),
        F.stddev_samp(amt).alias(f"{prefix}std_amt"),
        F.max(amt).alias(f"{prefix}max_amt"),
    ]


def customer_amount_profile(df: DataFrame, entity: str = schema.CUSTOMER, amount: str = schema.AMOUNT) -> DataFrame:
    """One row per customer: ``num_events``, ``mean_amt``, ``std_amt``, ``max_amt``."""
    return df.groupBy(entity).agg(*amount_profile_aggs(amount))


def attach_by_key(df: DataFrame, stats: DataFrame, key: str | Sequence[str], pool_nulls: bool = True) -> DataFrame:
    """Left-joins per-key statistics; a row with a null key part gets the pooled null group's row.

    Non-null keys use an ordinary equi-join (adaptive execution splits a hot
    key). Rows with a null key part form one pooled group whose statistics are
    a single row, broadcast to them, so that group is never gathered in one
    task. With ``pool_nulls=False`` those rows get null statistics instead.
    """
    keys = [key] if isinstance(key, str) else list(key)
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    value_cols = [c for c in stats.columns if c not in keys]
    known = df.where(~any_null).join(stats.where(~any_null), keys, "left").select(*df.columns, *value_cols)
    null_rows = df.where(any_null)
    if pool_nulls:
        pooled_stats = F.broadcast(stats.where(any_null).select(*value_cols))
        pooled = null_rows.join(pooled_stats, F.lit(True), "left")
    else:
        pooled = null_rows.select("*", *[F.lit(None).cast(stats.schema[c].dataType).alias(c) for c in value_cols])
    return known.unionByName(pooled.select(*df.columns, *value_cols))


def amount_scores(
    df: DataFrame, entity: str = schema.CUSTOMER, amount: str = schema.AMOUNT, eps: float = EPS
) -> DataFrame:
    """Adds the customer profile and the amount scores.

    ``amt_zscore`` is ``amt - mean_amt / (std_amt + eps)``, the feature
    table's long-standing bracketing (only the mean is divided); ``amt_zscore_standard`` is the usual
    ``(amt - mean_amt) / (std_amt + eps)``. ``log_amt`` is ln(1 + amount) of the
    unfilled amount, null when it is null or not above -1.
    """
    # Stored, so that adaptive execution can split a customer with a large share of the events.
    prof = cut_lineage(customer_amount_profile(df, entity, amount))
    out = df.join(prof, entity, "left")
    amt = filled_amount(amount)
    return out.select(
        *df.columns,
        amt.alias("amt"),
        "num_events",
        "mean_amt",
        "std_amt",
        "max_amt",
        (amt - F.col("mean_amt") / (F.col("std_amt") + eps)).alias("amt_zscore"),
        ((amt - F.col("mean_amt")) / (F.col("std_amt") + eps)).alias("amt_zscore_standard"),
        F.log1p(F.col(amount)).alias("log_amt"),
    )


MISSING_FLAGS: Mapping[str, str] = {
    "device_missing": "device_system_version",
    "browser_missing": "browser_language",
    "timezone_missing": "timezone",
}
RISK_FLAGS: Mapping[str, str] = {
    "voip_flag": "phone_voip_call_state",
    "rdp_flag": "web_rdp_connection",
    "compromised_flag": "compromised",
}
# Columns whose different values are counted per session.
SESSION_CATEGORIES: Mapping[str, str] = {
    "session_unique_event_types": "event_type_nm",
    "session_unique_channel_types": "channel_indicator_type",
    "session_unique_os_types": "operating_system_type",
}


def device_flag_columns(raw_compromised: bool = False) -> list[Column]:
    """Missing-device flags (1 when null) and risk flags (1 when the value is 1, null stays null)."""
    cols = [F.col(src).isNull().cast("tinyint").alias(name) for name, src in MISSING_FLAGS.items()]
    for name, src in RISK_FLAGS.items():
        v = lenient_tinyint(src) if (raw_compromised and src == "compromised") else F.col(src)
        cols.append((v == 1).cast("tinyint").alias(name))
    return cols


def session_stats(
    df: DataFrame,
    session: str = schema.SESSION,
    entity: str = schema.CUSTOMER,
    amount: str = schema.AMOUNT,
    time: str | None = schema.TIME,
    gap: str | None = "time_diff",
    median: str = "exact",
    with_customers: bool = False,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """One row per session id (sessions ignore the customer; null ids pool into one).

    Event count, amount sum, mean, median and maximum with nulls as 0;
    duration from the first to the last known time in whole seconds; the mean
    gap; and distinct event types, channels and operating systems with null
    counted as a value. ``median="approx"`` uses a bounded-memory sketch.
    """
    amt = filled_amount(amount)
    if median == "exact":
        # Sessions are small, except the pooled null session: its median comes
        # from a distributed selection instead of one task's value histogram.
        med = F.median(F.when(F.col(session).isNotNull(), amt))
        _, pooled_median = exact_median(df.where(F.col(session).isNull()).select(amt.alias("_amt")), "_amt")
        med = F.when(F.col(session).isNull(), F.lit(pooled_median).cast("double")).otherwise(med)
    else:
        med = F.percentile_approx(amt, 0.5, 10_000).cast("double")
    aggs: list[Column] = []
    if with_customers:
        aggs.append(F.countDistinct(entity).alias("n_customers"))
    aggs += [
        F.count(F.lit(1)).alias("session_num_events"),
        exact_sum(amt).alias("session_sum_amt"),
        exact_mean(amt).alias("session_mean_amt"),
        med.alias("session_median_amt"),
        F.max(amt).alias("session_max_amt"),
    ]
    if time is not None:
        s = epoch_seconds(time)
        aggs.append((F.max(s) - F.min(s)).alias("session_duration"))
    if gap is not None:
        aggs.append(F.avg(gap).alias("session_avg_time_diff"))
    for name, c in SESSION_CATEGORIES.items():
        aggs.append(distinct_with_null(c).alias(name))
    return df.groupBy(session).agg(*aggs, *extra)


def distinct_with_null(c: str) -> Column:
    """Distinct values of a low-cardinality column, null counted as one more value."""
    return (F.size(F.collect_set(F.col(c))) + F.max(F.col(c).isNull().cast("int"))).cast("long")


def customer_session_stats(df: DataFrame, entity: str = schema.CUSTOMER) -> DataFrame:
    """Per customer, event-weighted mean and maximum of its sessions' event counts and amount sums.

    ``df`` carries ``session_num_events`` and ``session_sum_amt`` on every event.
    """
    return df.groupBy(entity).agg(*customer_session_aggs())


def customer_session_aggs() -> list[Column]:
    return [
        F.avg("session_num_events").alias("cust_avg_num_events_per_session"),
        F.max("session_num_events").alias("cust_max_num_events_per_session"),
        F.avg("session_sum_amt").alias("cust_avg_sum_amt_per_session"),
        F.max("session_sum_amt").alias("cust_max_sum_amt_per_session"),
    ]


def gap_statistics(df: DataFrame, by: Sequence[str] = (), gap: str = "time_diff", median: str = "exact") -> DataFrame:
    """Count, mean, median and maximum of a gap column, over the table or per group."""
    g = F.col(gap)
    if median != "exact":
        med = F.percentile_approx(g, 0.5, 10_000).cast("double")
    elif by:
        med = F.median(g)
    else:
        # One group holding the whole table: distributed selection.
        med = F.lit(exact_median(df, gap)[1]).cast("double")
    aggs = [
        F.count(g).alias("n_gaps"),
        F.avg(g).alias("mean_time_diff"),
        med.alias("median_time_diff"),
        F.max(g).cast("long").alias("max_time_diff"),
    ]
    return df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)
