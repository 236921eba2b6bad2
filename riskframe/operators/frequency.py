"""Category frequency tables: fit, store, rarity, lookup and incremental merge.

All sixteen tables are counted in one scan with grouping sets; the map-side
partial aggregation leaves only one row per key and task to shuffle. The
fitted tables are stored, so Spark knows their sizes and chooses how lookups
join them.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from urllib.parse import unquote, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from riskframe import schema
from riskframe.functions.parsing import hour_of, key_text
from riskframe.operators.cleaning import union_all

RARE_QUANTILE = "0.05"


def with_hour(df: DataFrame, time: str = schema.TIME) -> DataFrame:
    return df.withColumn("hour", hour_of(time))


def _key_columns(tables: Mapping[str, Sequence[str]]) -> list[str]:
    cols: list[str] = []
    for keys in tables.values():
        for k in keys:
            if k not in cols:
                cols.append(k)
    return cols


def fit_frequencies_long(df: DataFrame, tables: Mapping[str, Sequence[str]] = schema.FREQUENCY_TABLES) -> DataFrame:
    """Counts rows per key of every table in one pass, as a long table.

    Columns: ``table_name``, one column per distinct key column (typed, null
    where not part of the table's key) and ``freq``. A null key value is a key
    of its own; ``grouping_id`` tells it apart from a column that is not grouped.
    """
    cols = _key_columns(tables)
    sets = [[F.col(k) for k in keys] for keys in tables.values()]
    grouped = df.groupingSets(sets, *[F.col(c) for c in cols]).agg(
        F.count(F.lit(1)).alias("freq"), F.grouping_id().alias("_gid")
    )
    n = len(cols)
    name_of_gid = []
    for name, keys in tables.items():
        gid = sum(1 << (n - 1 - i) for i, c in enumerate(cols) if c not in keys)
        name_of_gid.append((gid, name))
    table_name = F.lit(None).cast("string")
    for gid, name in reversed(name_of_gid):
        table_name = F.when(F.col("_gid") == gid, F.lit(name)).otherwise(table_name)
    return grouped.select(table_name.alias("table_name"), *cols, "freq")


def to_text_form(long: DataFrame, tables: Mapping[str, Sequence[str]] = schema.FREQUENCY_TABLES) -> DataFrame:
    """``table_name, key1, key2, freq`` with keys as text; key2 is null for one-column tables."""
    key1 = F.lit(None).cast("string")
    key2 = F.lit(None).cast("string")
    for name, keys in tables.items():
        is_t = F.col("table_name") == name
        key1 = F.when(is_t, key_text(keys[0])).otherwise(key1)
        if len(keys) > 1:
            key2 = F.when(is_t, key_text(keys[1])).otherwise(key2)
    return long.select("table_name", key1.alias("key1"), key2.alias("key2"), F.col("freq").cast("long").alias("freq"))


def split_tables(long: DataFrame, tables: Mapping[str, Sequence[str]] = schema.FREQUENCY_TABLES) -> dict[str, DataFrame]:
    """One DataFrame per table: its own typed key columns and a count column named after it."""
    return {
        name: long.where(F.col("table_name") == name).select(*keys, F.col("freq").alias(name))
        for name, keys in tables.items()
    }


def merge_tables(tables: Mapping[str, Sequence[str]], parts: Sequence[Mapping[str, DataFrame]]) -> dict[str, DataFrame]:
    """Adds up several fits of the same tables key by key (null keys match null keys)."""
    out = {}
    for name, keys in tables.items():
        stacked = parts[0][name]
        for p in parts[1:]:
            stacked = stacked.unionByName(p[name])
        out[name] = stacked.groupBy(*keys).agg(F.sum(name).cast("long").alias(name))
    return out


def long_from_tables(tables: Mapping[str, Sequence[str]], fitted: Mapping[str, DataFrame]) -> DataFrame:
    """The text form of a set of stored per-table DataFrames."""
    parts = []
    for name, keys in tables.items():
        t = fitted[name]
        parts.append(
            t.select(
                F.lit(name).alias("table_name"),
                key_text(keys[0]).alias("key1"),
                (key_text(keys[1]) if len(keys) > 1 else F.lit(None).cast("string")).alias("key2"),
                F.col(name).cast("long").alias("freq"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _nearest_position(n: Column, q: str) -> Column:
    """0-based position floor((n - 1) * q + 0.5), in exact decimal arithmetic."""
    return F.floor((n - 1).cast("decimal(20,0)") * F.lit(q).cast("decimal(10,8)") + F.lit("0.5").cast("decimal(2,1)")).cast(
        "long"
    )


def rarity_thresholds(text_form: DataFrame, q: str = RARE_QUANTILE) -> DataFrame:
    """Per table: ``n_keys``, the nearest-rank ``threshold`` of the per-key counts, ``n_rare``.

    Works on the histogram of counts (one row per table and count value), so
    its size is bounded by the distinct count values, not by the keys.
    """
    hist = text_form.groupBy("table_name", "freq").agg(F.count(F.lit(1)).alias("_keys"))
    by_table = W.partitionBy("table_name")
    cum = F.sum("_keys").over(by_table.orderBy("freq").rowsBetween(W.unboundedPreceding, W.currentRow))
    h = hist.select("*", cum.alias("_cum"), F.sum("_keys").over(by_table).alias("n_keys"))
    h = h.withColumn("_pos", _nearest_position(F.col("n_keys"), q))
    thr = h.where(F.col("_cum") > F.col("_pos")).groupBy("table_name", "n_keys").agg(F.min("freq").alias("threshold"))
    rare = h.join(thr.select("table_name", "threshold"), "table_name").groupBy("table_name").agg(
        F.sum(F.when(F.col("freq") < F.col("threshold"), F.col("_keys")).otherwise(0)).cast("long").alias("n_rare")
    )
    return thr.join(rare, "table_name").select(
        "table_name", F.col("n_keys").cast("long"), F.col("threshold").cast("long"), "n_rare"
    )


def approx_rarity_thresholds(
    text_form: DataFrame, tables: Sequence[str] = tuple(schema.FREQUENCY_TABLES), q: str = RARE_QUANTILE
) -> DataFrame:
    """Rarity thresholds from a bounded-memory quantile sketch of the per-key counts.

    The sketch returns the value at 0-based rank ceil(p * n) - 1; ``p`` is set
    per table so that this rank is the nearest rank floor((n - 1) * q + 0.5).
    ``n_rare`` is exact for the threshold returned.
    """
    sizes = {r["table_name"]: r["n"] for r in text_form.groupBy("table_name").agg(F.count(F.lit(1)).alias("n")).collect()}
    aggs = []
    for t in tables:
        n = sizes.get(t, 0)
        if n == 0:
            continue
        pos = math.floor((n - 1) * Fraction(q) + Fraction(1, 2))
        p = min(1.0, (pos + 0.5) / n)
        aggs.append(F.percentile_approx(F.when(F.col("table_name") == t, F.col("freq")), p, 10_000).alias(t))
    row = text_form.agg(*aggs)
    stacked = row.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("table_name"), F.col(c).alias("threshold")) for c in row.columns])).alias("_r")
    ).select("_r.*")
    counts = text_form.join(stacked, "table_name").groupBy("table_name", "threshold").agg(
        F.count(F.lit(1)).alias("n_keys"),
        F.sum(F.when(F.col("freq") < F.col("threshold"), 1).otherwise(0)).cast("long").alias("n_rare"),
    )
    return counts.select("table_name", F.col("n_keys").cast("long"), F.col("threshold").cast("long"), "n_rare")


def rare_keys(text_form: DataFrame, thresholds: DataFrame, tables: Mapping[str, Sequence[str]] = schema.FREQUENCY_TABLES) -> DataFrame:
    """Keys whose count lies strictly below their table's threshold, with the flag they set."""
    flag = F.lit(None).cast("string")
    for name, keys in tables.items():
        flag = F.when(F.col("table_name") == name, F.lit(schema.rare_flag_name(tuple(keys)))).otherwise(flag)
    return (
        text_form.join(thresholds.select("table_name", "threshold"), "table_name")
        .where(F.col("freq") < F.col("threshold"))
        .select("table_name", "key1", "key2", "freq", flag.alias("flag_name"))
    )


@dataclass
class FrequencyEncoder:
    """Fitted frequency tables with their rarity flags, ready to attach to any split.

    ``tables`` maps a table name to a DataFrame of its key columns, the count
    column (named after the table) and the tinyint-like rarity flag column.
    ``rows`` holds each table's row count, checked before broadcasting.
    """

    specs: Mapping[str, Sequence[str]]
    tables: dict[str, DataFrame]
    rows: dict[str, int]

    @classmethod
    def fit(
        cls,
        spark: SparkSession,
        fitted: Mapping[str, DataFrame],
        specs: Mapping[str, Sequence[str]] = schema.FREQUENCY_TABLES,
        q: str = RARE_QUANTILE,
    ) -> "FrequencyEncoder":
        text = long_from_tables(specs, fitted)
        thr = rarity_thresholds(text, q).collect()
        limits = {r["table_name"]: (r["threshold"], r["n_keys"]) for r in thr}
        tables, rows = {}, {}
        for name, keys in specs.items():
            threshold, n_keys = limits.get(name, (None, 0))
            flag = schema.rare_flag_name(tuple(keys))
            rare = F.lit(0) if threshold is None else (F.col(name) < F.lit(threshold)).cast("int")
            tables[name] = fitted[name].select(*keys, F.col(name).cast("long").alias(name), rare.alias(flag))
            rows[name] = int(n_keys)
        return cls(specs, tables, rows)

    def count_columns(self) -> list[str]:
        return list(self.specs)

    def flag_columns(self) -> list[str]:
        return [schema.rare_flag_name(tuple(k)) for k in self.specs.values()]

    def transform(self, df: DataFrame) -> DataFrame:
        """Adds each table's count (null for null or unseen keys) and rarity flag (0 when not rare).

        The fitted tables are stored, so Spark knows their size and chooses the join.
        """
        out = df
        for name, keys in self.specs.items():
            t = self.tables[name]
            # Same-name keys: an equi-join on them, where a null key never matches.
            out = out.join(t, list(keys), "left")
        flags = self.flag_columns()
        counts = self.count_columns()
        return out.select(
            *[F.col(c) for c in df.columns],
            *[F.col(c) for c in counts],
            *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in flags],
        )


def file_heads(spark: SparkSession, path: str, n: int) -> DataFrame:
    """The first ``n`` stored rows of a Parquet table: files in name order, rows in file order.

    Files are counted in name order, twice as many at a time, until they hold ``n`` rows. Counting reads
    only their footers, and the files past these are never opened.
    """
    df = spark.read.parquet(path)
    names = sorted(df.inputFiles())
    place = F.col("_metadata.row_index")
    if len(names) < 2:
        return df.where(place < n)

    def read(some: Sequence[str]) -> DataFrame:
        return spark.read.schema(df.schema).option("basePath", path).parquet(*[unquote(name) for name in some])

    full, left, at, step = 0, n, 0, 1
    while at < len(names) and full == at and left:
        some = names[at : at + step]
        counts = read(some).groupBy("_metadata.file_path").agg(F.count(F.lit(1))).collect()
        # The two sources of names write the part before the path in different ways.
        rows = {urlsplit(name).path: count for name, count in counts}
        for name in some:
            count = rows.get(urlsplit(name).path, 0)
            if count > left:
                break
            full, left = full + 1, left - count
        at, step = at + len(some), step * 2
    heads = [read(names[:full])] if full else []
    if full < len(names) and (left or not full):
        heads.append(read(names[full : full + 1]).where(place < left))
    return union_all(heads)
