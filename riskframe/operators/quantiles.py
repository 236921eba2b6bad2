"""Exact order statistics of large groups without gathering a group's values in one task.

Selection by histogram refinement: each pass counts the rows of every wanted
value's current range in a fixed number of equal-width buckets, for all groups
at once. The bucket that holds the wanted rank becomes the next range. After a few
passes the ranges hold hardly any different values, which are then counted one by one.
The work is a few scans of one column, each spread over the whole cluster, whatever
the size and the number of the groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.session import cut_lineage

BUCKETS = 4096
PASSES = 3


def _ranked(values: DataFrame, ranks: Column, buckets: int = BUCKETS) -> DataFrame:
    """``_by``, ``_rank`` and ``_v``: the values at the 0-based ranks, in ascending order, of each group.

    ``values`` has ``_by`` and ``_v`` without null values and should be stored; ``ranks`` is an array that may depend on the group's
    row count ``n``. Ranks outside a group are left out.
    """
    groups = values.groupBy("_by").agg(F.count(F.lit(1)).alias("n"), F.min("_v").alias("lo"), F.max("_v").alias("hi"))
    wanted = groups.select("_by", "lo", "hi", "n", F.explode(F.array_distinct(ranks)).alias("_rank")).where("_rank >= 0 and _rank < n")
    wanted = cut_lineage(wanted.select(F.col("_by").alias("g"), "_rank", F.col("_rank").alias("left"), "lo", "hi"))

    def counted(cell: Column) -> DataFrame:
        """The cell that holds the wanted rank, per group and rank."""
        inside = values.join(wanted, F.col("_by").eqNullSafe(F.col("g")) & F.col("_v").between(F.col("lo"), F.col("hi")))
        cells = inside.groupBy("g", "_rank", "left", cell.alias("cell")).agg(
            F.count(F.lit(1)).alias("c"), F.min("_v").alias("lo"), F.max("_v").alias("hi")
        )
        before = F.sum("c").over(Window.partitionBy("g", "_rank").orderBy("cell")) - F.col("c")
        cells = cells.withColumn("before", before).where("before <= left and left < before + c")
        return cells.select("g", "_rank", (F.col("left") - F.col("before")).alias("left"), "lo", "hi")

    share = (F.col("_v") - F.col("lo")) / (F.col("hi") - F.col("lo"))
    bucket = F.when(F.col("hi") > F.col("lo"), F.least(F.floor(share * buckets), F.lit(buckets - 1))).otherwise(0)
    for _ in range(PASSES):
        wanted = cut_lineage(counted(bucket))
    return counted(F.col("_v")).select(F.col("g").alias("_by"), "_rank", F.col("lo").alias("_v"))


def _values(df: DataFrame, by: Column, column: str) -> DataFrame:
    return cut_lineage(df.select(by.alias("_by"), F.col(column).cast("double").alias("_v")).where(F.col("_v").isNotNull()))


def nth_values(df: DataFrame, column: str, ranks: Sequence[int], buckets: int = BUCKETS) -> dict[int, float | None]:
    """Values at the 0-based ``ranks`` of the non-null values of ``column`` in ascending order."""
    found = _ranked(_values(df, F.lit(0), column), F.array(*[F.lit(r).cast("long") for r in ranks]), buckets) if ranks else None
    return dict.fromkeys(ranks) | ({r["_rank"]: r["_v"] for r in found.collect()} if found is not None else {})


def ranked_by(df: DataFrame, by: str, column: str, ranks: Column) -> DataFrame:
    """``by``, ``rank`` and ``value``: the values of ``column`` at 0-based ranks of their group, in ascending order.

    ``ranks`` is an array that may depend on ``n``, the group's number of non-null values.
    """
    return _ranked(_values(df, F.col(by), column), ranks).toDF(by, "rank", "value")


def _medians(values: DataFrame) -> DataFrame:
    """``_by`` and ``median``, the mean of the two middle values when their number is even."""
    middle = F.array(F.floor((F.col("n") - 1) / 2), F.floor(F.col("n") / 2))
    return _ranked(values, middle).groupBy("_by").agg((F.min("_v") + (F.max("_v") - F.min("_v")) * 0.5).alias("median"))


def exact_median(df: DataFrame, column: str) -> tuple[int, float | None]:
    """Count of non-null values and their median."""
    values = _values(df, F.lit(0), column)
    found = _medians(values).first()
    return values.count(), found["median"] if found else None


def medians_by(df: DataFrame, by: str, column: str) -> DataFrame:
    """Exact median of ``column`` per value of ``by`` (null a group of its own; null where a group has no values)."""
    medians = _medians(_values(df, F.col(by), column))
    return (
        df.select(by)
        .distinct()
        .join(medians, F.col(by).eqNullSafe(F.col("_by")), "left")
        .select(by, F.col("median").alias(f"{column}_median"))
    )
