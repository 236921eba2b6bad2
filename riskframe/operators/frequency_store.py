"""A stored set of frequency tables that new splits are merged into.

Each merge writes a new version folder holding all sixteen tables and a
manifest of the splits merged so far; the newest complete version is the
current one. Merging a split already in the manifest changes nothing, so a
job that reruns after a stop never counts a split twice.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from riskframe import schema
from riskframe.operators.frequency import fit_frequencies_long, merge_tables, split_tables
from riskframe.sources import store

MANIFEST = "_merged_splits"


class FrequencyStore:
    def __init__(self, spark: SparkSession, folder: str, specs: Mapping[str, Sequence[str]] = schema.FREQUENCY_TABLES):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.specs = specs

    def _version_dir(self, v: int) -> str:
        return f"{self.folder}/v{v:06d}"

    def _complete(self, v: int) -> bool:
        return store.tables_complete(self.spark, self._version_dir(v), [*self.specs, MANIFEST])

    def current_version(self) -> int | None:
        v, last = 0, None
        while self._complete(v):
            last, v = v, v + 1
        return last

    def merged_splits(self) -> set[str]:
        v = self.current_version()
        if v is None:
            return set()
        rows = store.read_stored(self.spark, f"{self._version_dir(v)}/{MANIFEST}").collect()
        return {r["split"] for r in rows}

    def tables(self) -> dict[str, DataFrame]:
        v = self.current_version()
        if v is None:
            raise LookupError("no split merged yet")
        return store.load_tables(self.spark, self._version_dir(v), self.specs)

    def merge(self, split: str, rows: DataFrame) -> bool:
        """Adds the counts of ``rows`` (with ``hour``) under the name ``split``; False if already merged."""
        v = self.current_version()
        done = self.merged_splits()
        if split in done:
            return False
        fresh = split_tables(fit_frequencies_long(rows, self.specs), self.specs)
        merged = fresh if v is None else merge_tables(self.specs, [self.tables(), fresh])
        target = self._version_dir(0 if v is None else v + 1)
        store.save_tables(merged, target)
        manifest = self.spark.createDataFrame([(s,) for s in sorted(done | {split})], "split string")
        store.write_table(manifest.coalesce(1), f"{target}/{MANIFEST}")
        return True
