"""Order-insensitive comparison of a Spark result with a DuckDB reference result."""

from __future__ import annotations

import datetime
import math

import duckdb
import pandas as pd

from riskframe import schema

TABLES = (*schema.SPLITS, schema.LABELS, "pretest_labels")


def duckdb_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item"):
        return v.item()
    return v


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, bool):
            out.append((1, str(int(v))))
        elif isinstance(v, int) or (isinstance(v, float) and v.is_integer() and abs(v) < 2**53):
            out.append((1, str(int(v))))
        elif isinstance(v, float):
            out.append((1, f"{v:.8g}"))
        else:
            out.append((2, str(v)))
    return tuple(out)


def _close(a, b, rel=1e-9, abs_=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def rows_of_spark(df) -> tuple[list[str], list[tuple]]:
    pdf = df.toPandas()
    return list(pdf.columns), [tuple(_norm(v) for v in r) for r in pdf.itertuples(index=False, name=None)]


def rows_of_duckdb(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    cols = rel.columns
    return cols, [tuple(_norm(v) for v in r) for r in rel.fetchall()]


def compare(spark_rows, duck_rows, rel: float = 1e-9) -> list[str]:
    """Differences between two result sets; empty when they match as multisets."""
    s_cols, s = spark_rows
    d_cols, d = duck_rows
    problems = []
    if [c.lower() for c in s_cols] != [c.lower() for c in d_cols]:
        problems.append(f"columns differ: {s_cols} vs {d_cols}")
        return problems
    if len(s) != len(d):
        problems.append(f"row counts differ: spark {len(s)} vs reference {len(d)}")
    ss, dd = sorted(s, key=_key), sorted(d, key=_key)
    bad = 0
    for a, b in zip(ss, dd):
        if not all(_close(x, y, rel) for x, y in zip(a, b)):
            bad += 1
            if bad <= 3:
                problems.append(f"row differs: spark {a} vs reference {b}")
    if bad:
        problems.append(f"{bad} rows differ")
    return problems
