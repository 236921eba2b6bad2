"""Parquet sinks, named table stores and resumable stage outputs.

Nothing here overwrites or deletes. A table at ``path`` is a folder of write
attempts, each a fresh sub-folder; an attempt counts only when Spark's
``_SUCCESS`` marker is present, and readers take the newest complete one. A
stage that stopped half way leaves an incomplete attempt that is ignored, and
rerunning it writes a new attempt beside it.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession

ATTEMPT_PREFIX = "attempt-"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def children(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs_path(spark, path)
    if not fs.exists(p) or not fs.getFileStatus(p).isDirectory():
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p))


def has_success(spark: SparkSession, folder: str) -> bool:
    """True when the Parquet folder was written to the end."""
    fs, p = _fs_path(spark, folder.rstrip("/") + "/_SUCCESS")
    return bool(fs.exists(p))


def latest_attempt(spark: SparkSession, path: str) -> str | None:
    """The newest completely written attempt of the table at ``path``."""
    done = [c for c in children(spark, path) if c.startswith(ATTEMPT_PREFIX) and has_success(spark, f"{path}/{c}")]
    return f"{path.rstrip('/')}/{done[-1]}" if done else None


def is_complete(spark: SparkSession, path: str) -> bool:
    return latest_attempt(spark, path) is not None


def new_attempt(path: str) -> str:
    """A fresh attempt folder; names sort by creation time."""
    return f"{path.rstrip('/')}/{ATTEMPT_PREFIX}{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def write_table(df: DataFrame, path: str, folders_by: Sequence[str] = ()) -> str:
    """Writes ``df`` as a new attempt of the table at ``path``, split into folders by some columns, and returns the attempt folder."""
    attempt = new_attempt(path)
    df.write.mode("errorifexists").option("compression", "zstd").partitionBy(*folders_by).parquet(attempt)
    return attempt


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete attempt of the table at ``path``."""
    attempt = latest_attempt(spark, path)
    if attempt is None:
        raise FileNotFoundError(f"no completely written table at {path}")
    return spark.read.parquet(attempt)


def written_at(spark: SparkSession, path: str) -> int:
    """When the newest complete attempt of the table at ``path`` was begun, in nanoseconds; 0 if there is none."""
    attempt = latest_attempt(spark, path)
    return int(attempt.rsplit("/", 1)[-1].split("-")[1]) if attempt else 0


def changed_at(spark: SparkSession, path: str) -> int:
    """When the file or folder at ``path`` was last changed, in nanoseconds; 0 where the storage doesn't say."""
    fs, p = _fs_path(spark, path)
    return int(fs.getFileStatus(p).getModificationTime()) * 1_000_000


def materialize(
    spark: SparkSession, path: str, build: Callable[[], DataFrame], force: bool = False, newer_than: int = 0
) -> tuple[DataFrame, bool]:
    """Reuse the table at ``path`` if completely written, else build, write and read it back.

    ``newer_than`` is the time of the youngest input; a table begun before it is built again.
    Returns the table and whether it was computed in this call. Reading the
    written table back cuts the lineage, so later stages do not recompute it.
    """
    if not force:
        attempt = latest_attempt(spark, path)
        if attempt is not None and written_at(spark, path) > newer_than:
            return spark.read.parquet(attempt), False
    return spark.read.parquet(write_table(build(), path)), True


def save_tables(tables: Mapping[str, DataFrame], folder: str, parallel: int = 8) -> None:
    """Write each table under its own name inside ``folder``; the independent writes run side by side."""
    items = list(tables.items())
    with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(items)))) as pool:
        list(pool.map(lambda kv: write_table(kv[1], f"{folder.rstrip('/')}/{kv[0]}"), items))


def tables_complete(spark: SparkSession, folder: str, names: Iterable[str]) -> bool:
    return all(is_complete(spark, f"{folder.rstrip('/')}/{n}") for n in names)


def load_tables(spark: SparkSession, folder: str, names: Iterable[str]) -> dict[str, DataFrame]:
    return {n: read_stored(spark, f"{folder.rstrip('/')}/{n}") for n in names}
