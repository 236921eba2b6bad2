"""Label-aware profiling reports of an event window.

Each report is one or two aggregates over the events; any ranking or
quantile step runs on the aggregated result, whose size is bounded by the
number of groups (category values, hours, customers), never on raw events.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskframe import schema
from riskframe.functions.parsing import key_text, lenient_tinyint
from riskframe.operators.quantiles import medians_by, nth_values
from riskframe.session import cut_lineage

QUARTILES = (("25%", "0.25"), ("50%", "0.5"), ("75%", "0.75"))


def nearest_rank(n: int, q: str | float) -> int:
    """0-based position floor((n - 1) * q + 0.5) of the nearest-rank quantile, in exact arithmetic."""
    return math.floor((n - 1) * Fraction(str(q)) + Fraction(1, 2))


def _sketch_fraction(n: int, pos: int) -> float:
    """Percentage for the approximate percentile sketch, which returns rank ceil(p * n) - 1."""
    return min(1.0, (pos + 0.5) / n)


def table_shape(df: DataFrame) -> DataFrame:
    """One row per column: 1-based ``position``, ``column_name``, ``data_type`` and the table's ``n_rows``."""
    spark = df.sparkSession
    cols = spark.createDataFrame(
        [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)],
        "position int, column_name string, data_type string",
    )
    total = df.agg(F.count(F.lit(1)).alias("n_rows"))
    return cols.join(F.broadcast(total), F.lit(True), "inner")


def null_counts(df: DataFrame) -> DataFrame:
    """Null count and share of every column, computed in one aggregate."""
    aggs = [F.count(F.lit(1)).alias("_n")] + [F.count_if(F.col(c).isNull()).alias(f"_c{i}") for i, c in enumerate(df.columns)]
    row = df.agg(*aggs)
    stacked = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_c{i}").alias("null_count")) for i, c in enumerate(df.columns)])
    )
    return row.select(stacked.alias("_r"), "_n").select(
        "_r.column_name",
        F.col("_r.null_count").cast("long").alias("null_count"),
        F.when(F.col("_n") > 0, F.col("_r.null_count") / F.col("_n")).alias("null_share"),
    )


def class_balance(df: DataFrame, target: str = schema.TARGET) -> DataFrame:
    """Rows and their share per target value, unlabelled rows as a class of their own."""
    per = df.groupBy(target).agg(F.count(F.lit(1)).alias("len"))
    total = df.agg(F.count(F.lit(1)).alias("_all"))
    return per.join(F.broadcast(total), F.lit(True)).select(target, "len", (F.col("len") / F.col("_all")).alias("ratio"))


def describe(df: DataFrame, column: str, approx: bool = False) -> DataFrame:
    """count, null_count, mean, std, min, nearest-rank quartiles and max of one numeric column.

    The quartiles are exact order statistics found by distributed selection
    (or, with ``approx``, a bounded-memory sketch set to the nearest-rank
    position), so no task ever holds all values of the column.
    """
    c = F.col(column)
    n = df.agg(F.count(c)).first()[0]
    aggs: list[Column] = [
        F.count(c).cast("double").alias("count"),
        F.count_if(c.isNull()).cast("double").alias("null_count"),
        F.avg(c).cast("double").alias("mean"),
        F.stddev_samp(c).cast("double").alias("std"),
        F.min(c).cast("double").alias("min"),
    ]
    exact = {} if (approx or n == 0) else nth_values(df, column, [nearest_rank(n, q) for _, q in QUARTILES])
    for label, q in QUARTILES:
        if n == 0:
            aggs.append(F.lit(None).cast("double").alias(label))
            continue
        pos = nearest_rank(n, q)
        if approx:
            aggs.append(F.percentile_approx(c, _sketch_fraction(n, pos), 10_000).cast("double").alias(label))
        else:
            aggs.append(F.lit(exact[pos]).cast("double").alias(label))
    aggs.append(F.max(c).cast("double").alias("max"))
    row = df.agg(*aggs)
    names = ["count", "null_count", "mean", "std", "min", *[q[0] for q in QUARTILES], "max"]
    return row.select(
        F.explode(F.array(*[F.struct(F.lit(s).alias("statistic"), F.col(f"`{s}`").alias("value")) for s in names])).alias("_r")
    ).select("_r.statistic", "_r.value")


def stats_by_class(df: DataFrame, value: str = schema.AMOUNT, target: str = schema.TARGET) -> DataFrame:
    """Rows, mean and median of non-null values per target value (null target included).

    One class can hold most rows, so medians come from distributed selection.
    """
    v = F.col(value)
    narrow = cut_lineage(df.select(target, value))
    agg = narrow.groupBy(target).agg(F.count(F.lit(1)).alias("n_rows"), F.avg(v).alias("mean_amt"))
    med = medians_by(narrow, target, value)
    return agg.join(med, agg[target].eqNullSafe(med[target]), "left").select(
        agg[target], "n_rows", "mean_amt", F.col(f"{value}_median").alias("median_amt")
    )


def ranked(df: DataFrame, key: str | Sequence[str], rate: str, within: Sequence[str] = ()) -> DataFrame:
    """Adds ``position``: rate descending with null rates first, then key ascending, null key first.

    Runs on an aggregated table of one row per group.
    """
    keys = [key] if isinstance(key, str) else list(key)
    w = W.partitionBy(*within) if within else W.partitionBy(F.lit(0))
    w = w.orderBy(F.col(rate).desc_nulls_first(), *[F.col(k).asc_nulls_first() for k in keys])
    return df.withColumn("position", F.row_number().over(w).cast("int"))


def target_rate(df: DataFrame, by: str | Column, name: str | None = None, target: str = schema.TARGET) -> DataFrame:
    """Rows (labelled or not) and the mean target of the labelled rows per value of ``by``."""
    col = F.col(by) if isinstance(by, str) else by
    name = name or (by if isinstance(by, str) else "key")
    per = df.groupBy(col.alias(name)).agg(F.count(F.lit(1)).alias("len"), F.avg(target).alias("fraud_rate"))
    return ranked(per, name, "fraud_rate").select(name, "len", "fraud_rate", "position")


def target_rate_by_flags(
    df: DataFrame, flags: Sequence[str] = schema.RISK_FLAG_COLUMNS, target: str = schema.TARGET
) -> DataFrame:
    """On labelled rows: count and fraud rate per flag and value, ranked within each flag.

    The flags are stacked into (flag, value) pairs so one grouped aggregate
    serves all of them; ``compromised`` is cast leniently first.
    """
    lab = df.where(F.col(target).isNotNull())

    def as_int(c: str) -> Column:
        dtype = dict(df.dtypes)[c]
        return (lenient_tinyint(c) if dtype == "string" else F.col(c)).cast("int")

    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("flag"), as_int(c).alias("value")) for c in flags])).alias("_p")
    per = lab.select(pairs, F.col(target).alias("_t")).select("_p.*", "_t").groupBy("flag", "value").agg(
        F.count(F.lit(1)).alias("count"), F.avg("_t").alias("fraud_rate")
    )
    return ranked(per, "value", "fraud_rate", within=["flag"]).select("flag", "value", "count", "fraud_rate", "position")


def entity_activity(df: DataFrame, entity: str = schema.CUSTOMER, target: str = schema.TARGET) -> DataFrame:
    """Per customer: ``num_events`` and ``fraud_count`` (0 when it has no fraud label)."""
    return df.groupBy(entity).agg(
        F.count(F.lit(1)).alias("num_events"), F.coalesce(F.sum(target), F.lit(0)).cast("long").alias("fraud_count")
    )


def summarize(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Summary rows (count, null_count, mean, std, min, nearest-rank quartiles, max) for several columns."""
    parts = [describe(df, c).withColumnRenamed("value", c) for c in columns]
    out = parts[0]
    for p in parts[1:]:
        out = out.join(p, "statistic")
    order = {s: i for i, s in enumerate(["count", "null_count", "mean", "std", "min", "25%", "50%", "75%", "max"])}
    rank = F.create_map(*[x for k, v in order.items() for x in (F.lit(k), F.lit(v))])
    return out.withColumn("_o", rank[F.col("statistic")]).orderBy("_o").drop("_o")


def category_rates(
    df: DataFrame, columns: Sequence[str] = schema.CATEGORY_COLUMNS, target: str = schema.TARGET
) -> DataFrame:
    """Rows, labelled rows, fraud rows and fraud rate per value of each category column, in one long table."""
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), key_text(c).alias("value")) for c in columns])).alias("_p")
    t = F.col("_t")
    per = df.select(pairs, F.col(target).alias("_t")).select("_p.*", "_t").groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("len"),
        F.count(t).alias("labelled"),
        F.count_if(t == 1).alias("n_fraud"),
    )
    return per.select(
        "column_name",
        "value",
        "len",
        F.col("labelled").cast("long"),
        F.col("n_fraud").cast("long"),
        F.when(F.col("labelled") > 0, F.col("n_fraud") / F.col("labelled")).alias("fraud_rate"),
    )


def approx_median_by(df: DataFrame, by: str, value: str, names: tuple[str, str, str]) -> DataFrame:
    """Per group of ``by`` (a handful of groups): exact count and mean, sketch median of ``value``.

    The group sizes are read first so that each group's sketch percentage
    points at its own middle position; all sketches then fill in one scan.
    """
    v = F.col(value)
    sizes = df.where(v.isNotNull()).groupBy(by).agg(F.count(F.lit(1)).alias("n")).collect()
    exact = df.groupBy(by).agg(F.count(v).alias(names[0]), F.avg(v).alias(names[1]))
    if not sizes:
        return exact.withColumn(names[2], F.lit(None).cast(T.DoubleType()))
    key_type = dict(df.dtypes)[by]
    sketches, keys = [], []
    for i, r in enumerate(sizes):
        key, n = r[by], r["n"]
        in_group = F.col(by).isNull() if key is None else (F.col(by) == F.lit(key))
        frac = _sketch_fraction(n, (n - 1) // 2)
        sketches.append(F.percentile_approx(F.when(in_group, v), frac, 10_000).cast("double").alias(f"_m{i}"))
        keys.append(F.lit(key).cast(key_type))
    row = df.agg(*sketches)
    med = row.select(
        F.explode(F.array(*[F.struct(k.alias(by), F.col(f"_m{i}").alias(names[2])) for i, k in enumerate(keys)])).alias("_r")
    ).select("_r.*")
    return exact.join(med, exact[by].eqNullSafe(med[by]), "left").select(exact[by], names[0], names[1], names[2])
