"""Target-mean encodings: plain, smoothed and ordered (leakage-free).

Fitting is one grouped aggregate per column over the labelled training rows;
the result has one row per category value, is stored once, and is attached with
a join that Spark chooses by its size.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe import schema
from riskframe.functions.parsing import key_text
from riskframe.operators.timeline import blocked_running_totals
from riskframe.session import cut_lineage

PRIOR = "__prior__"
# Rows whose places in the ordered encoding agree but for these last bits are summed together.
BLOCK_BITS = 10
DEFAULT_ALPHA = 50


def target_mean_table(
    train: DataFrame, columns: Sequence[str] = schema.TARGET_ENCODED_COLUMNS, target: str = schema.TARGET
) -> DataFrame:
    """Long table ``column_name, value, n_rows, n_fraud, te`` plus one ``__prior__`` row.

    Values are text (integers in decimal, null kept as a value of its own).
    Computed in one scan: the columns are stacked as (name, value) pairs and
    grouped once, with map-side partial aggregation.
    """
    t = F.col(target)
    pairs = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), key_text(c).alias("value")) for c in columns])
    ).alias("_p")
    stacked = train.select(pairs, t.alias("_t")).select("_p.*", "_t")
    per_value = stacked.groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum((F.col("_t") == 1).cast("long")).alias("n_fraud"), F.avg("_t").alias("te")
    )
    prior = train.agg(
        F.lit(PRIOR).alias("column_name"),
        F.lit(None).cast("string").alias("value"),
        F.count(F.lit(1)).alias("n_rows"),
        F.sum((t == 1).cast("long")).alias("n_fraud"),
        F.avg(t).alias("te"),
    )
    return per_value.unionByName(prior).select(
        "column_name", "value", F.col("n_rows").cast("long"), F.coalesce(F.col("n_fraud"), F.lit(0)).cast("long").alias("n_fraud"), "te"
    )


@dataclass
class TargetEncoder:
    """Fitted per-value target statistics and the prior, applied to any table.

    ``stats`` maps a column to a DataFrame ``(column, n, s)`` with row count and
    target sum per value; ``prior`` is the mean target of the training rows.
    ``alpha`` = 0 gives the plain mean, otherwise ``(s + prior*alpha)/(n + alpha)``.
    """

    columns: Sequence[str]
    stats: dict[str, DataFrame]
    prior: float | None

    @classmethod
    def fit(
        cls,
        train: DataFrame,
        columns: Sequence[str] = schema.TARGET_ENCODED_COLUMNS,
        target: str = schema.TARGET,
    ) -> "TargetEncoder":
        """Fits on labelled rows; the prior is a single scalar pulled to the driver."""
        long = cut_lineage(target_mean_table(train, columns, target))
        return cls.from_table(train.sparkSession, long, train, columns)

    @classmethod
    def from_table(cls, spark: SparkSession, long: DataFrame, train: DataFrame, columns: Sequence[str]) -> "TargetEncoder":
        prior_row = long.where(F.col("column_name") == PRIOR).select("te").collect()
        prior = prior_row[0]["te"] if prior_row else None
        dtypes = dict(train.dtypes)
        stats = {}
        for c in columns:
            stats[c] = long.where(F.col("column_name") == c).select(
                F.col("value").cast(dtypes[c]).alias(c), F.col("n_rows").alias("_n"), F.col("n_fraud").alias("_s")
            )
        return cls(columns, stats, prior)

    def transform(self, df: DataFrame, alpha: float = 0, suffix: str = "_te") -> DataFrame:
        """Adds ``<column><suffix>``: the value's fitted encoding, the prior when null or unseen."""
        out = df
        prior = F.lit(self.prior).cast("double")
        for c in self.columns:
            t = self.stats[c]
            if alpha:
                enc = (F.col("_s") + prior * F.lit(float(alpha))) / (F.col("_n") + F.lit(float(alpha)))
            else:
                enc = F.col("_s") / F.col("_n")
            t = t.select(F.col(c).alias("_k"), enc.alias(f"{c}{suffix}"))
            cols = [out[x] for x in out.columns]
            out = out.join(t, out[c] == t["_k"], "left").select(*cols, F.coalesce(t[f"{c}{suffix}"], prior).alias(f"{c}{suffix}"))
        return out


def ordered_target_encoding(
    train: DataFrame,
    columns: Sequence[str] = schema.TARGET_ENCODED_COLUMNS,
    target: str = schema.TARGET,
    alpha: float = DEFAULT_ALPHA,
    prior: float | Column | None = None,
    entity: str = schema.CUSTOMER,
    time: str = schema.TIME,
    order_id: str = schema.EVENT,
    suffix: str = "_ote",
) -> DataFrame:
    """Each row gets, per column, the smoothed mean target of *earlier* rows with its value.

    Rows of a value are ordered by customer, then time (nulls first), then
    event id; ``(sum of earlier targets + prior*alpha) / (earlier rows + alpha)``,
    null on the value's first row, so a row's own label never leaks into it.

    The order is the same for all columns, so the rows are numbered along it once, range by
    range. Running sums stay within a value's rows of 1,024 neighbouring numbers, to which the
    totals of the earlier ones are added. No task sees all rows of a value or of a customer.
    """
    if prior is None:
        prior = train.agg(F.avg(target)).first()[0]
    prior_c = prior if isinstance(prior, Column) else F.lit(prior).cast("double")
    # A stored row id orders identical copies the same way for every column.
    base = cut_lineage(train.select("*", F.monotonically_increasing_id().alias("_rid")))
    order = [F.col(c).asc_nulls_first() for c in ("_by", "_at", "_no", "_rid")]
    narrow = base.select(
        "_rid",
        F.col(entity).alias("_by"),
        F.col(time).alias("_at"),
        F.col(order_id).alias("_no"),
        F.lit(1).cast("long").alias("_one"),
        F.col(target).cast("long").alias("_tg"),
        F.array(*[F.struct(F.lit(i).alias("_col"), key_text(c).alias("_val")) for i, c in enumerate(columns)]).alias("_values"),
    )
    # These ids grow along the order. Stored, since the ranges may be cut elsewhere when they are computed again.
    in_order = narrow.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_place", F.monotonically_increasing_id())
    in_order = cut_lineage(in_order.drop("_by", "_at", "_no"))
    stacked = in_order.select("_rid", "_place", "_one", "_tg", F.inline("_values"))
    scanned = blocked_running_totals(stacked, ["_col", "_val"], ["_place"], ["_one", "_tg"], F.shiftright("_place", BLOCK_BITS))
    n_before, s_before = F.col("cum__one") - F.col("_one"), F.col("cum__tg") - F.col("_tg")
    enc = F.when(n_before > 0, (s_before + prior_c * F.lit(float(alpha))) / (n_before + F.lit(float(alpha))))
    per_row = scanned.select("_rid", "_col", enc.alias("_enc")).groupBy("_rid").agg(
        *[F.max(F.when(F.col("_col") == i, F.col("_enc"))).alias(f"{c}{suffix}") for i, c in enumerate(columns)]
    )
    return base.join(per_row, "_rid").drop("_rid")
