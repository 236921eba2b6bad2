"""The resumable feature pipeline: raw splits and labels to model-ready tables.

Stages, each written to Parquet under the output folder and reused on a rerun
only when completely written (``_SUCCESS`` present) and newer than all their inputs:

1. clean the four event splits (``prepared/<split>``);
2. fit the sixteen frequency tables on cleaned pretrain, train and pretest
   (``frequency/<table>``); the test split never reaches the fit;
3. build features for every train row with its resolved label attached
   (``train_part_features``);
4. keep labelled rows and add the four plain target-mean encodings fitted on
   them (``train_features``);
5. build test features and add encodings fitted on stage 4's table
   (``test_features``).

Reading every stage's output back from storage cuts the lineage, so a lost
executor only recomputes within the current stage.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from riskframe import schema
from riskframe.operators.cleaning import clean_events, union_all
from riskframe.operators.frequency import FrequencyEncoder, fit_frequencies_long, split_tables, with_hour
from riskframe.operators.labels import attach_labels, labelled, resolve_labels
from riskframe.operators.target import TargetEncoder
from riskframe.plans.features import add_target_encodings, build_features
from riskframe.sources import store
from riskframe.session import input_bytes, size_for_input
from riskframe.sources.tables import read_events, read_labels, table_path


@dataclass(frozen=True)
class Layout:
    """Where each stage writes, under one output folder."""

    out_dir: str

    def prepared(self, split: str) -> str:
        return f"{self.out_dir}/prepared/{split}"

    @property
    def frequency(self) -> str:
        return f"{self.out_dir}/frequency"

    @property
    def train_part(self) -> str:
        return f"{self.out_dir}/train_part_features"

    @property
    def train(self) -> str:
        return f"{self.out_dir}/train_features"

    @property
    def test(self) -> str:
        return f"{self.out_dir}/test_features"


def clean_stage(spark: SparkSession, raw_dir: str, layout: Layout, force: bool = False) -> dict[str, DataFrame]:
    """Cleans each split into its own table; finished splits are reused, the rest are written."""

    def one(split: str) -> DataFrame:
        df, _ = store.materialize(
            spark,
            layout.prepared(split),
            lambda: clean_events(read_events(spark, raw_dir, split)),
            force,
            newer_than=store.changed_at(spark, table_path(raw_dir, split)),
        )
        return df

    # The splits are independent: their jobs run side by side on the cluster.
    with ThreadPoolExecutor(max_workers=len(schema.SPLITS)) as pool:
        return dict(zip(schema.SPLITS, pool.map(one, schema.SPLITS)))


def fit_frequency_store(
    spark: SparkSession, events: DataFrame, folder: str, force: bool = False, newer_than: int = 0
) -> dict[str, DataFrame]:
    """Fits and stores the sixteen frequency tables, or reloads them when all come from one fit begun after ``newer_than``.

    The grouping-sets aggregate runs once into a staging table; each named
    table is then written from that small result.
    """
    names = list(schema.FREQUENCY_TABLES)
    staging = f"{folder}/_all_keys"
    staged, _ = store.materialize(spark, staging, lambda: fit_frequencies_long(with_hour(events)), force, newer_than)
    fitted_at = store.written_at(spark, staging)
    if any(store.written_at(spark, f"{folder}/{name}") < fitted_at for name in names):
        store.save_tables(split_tables(staged), folder)
    return store.load_tables(spark, folder, names)


def frequency_stage(spark: SparkSession, prepared: dict[str, DataFrame], layout: Layout, force: bool = False) -> dict[str, DataFrame]:
    fit_rows = union_all([prepared[s] for s in schema.FIT_SPLITS])
    newest = max(store.written_at(spark, layout.prepared(s)) for s in schema.FIT_SPLITS)
    return fit_frequency_store(spark, fit_rows, layout.frequency, force, newest)


def encoder_inputs_at(spark: SparkSession, layout: Layout, split: str) -> int:
    """When the youngest of a cleaned split and the frequency tables was written."""
    return max(store.written_at(spark, p) for p in [layout.prepared(split), *[f"{layout.frequency}/{n}" for n in schema.FREQUENCY_TABLES]])


def train_part_stage(
    spark: SparkSession, raw_dir: str, prepared: dict[str, DataFrame], encoder: FrequencyEncoder, layout: Layout, force: bool = False
) -> DataFrame:
    def build() -> DataFrame:
        resolved = resolve_labels(read_labels(spark, raw_dir))
        return build_features(attach_labels(prepared["train_events"], resolved), encoder)

    newest = max(encoder_inputs_at(spark, layout, "train_events"), store.changed_at(spark, table_path(raw_dir, schema.LABELS)))
    df, _ = store.materialize(spark, layout.train_part, build, force, newest)
    return df


def encode_train_stage(spark: SparkSession, train_part: DataFrame, layout: Layout, force: bool = False) -> DataFrame:
    """Labelled train rows with plain target means fitted on those same rows.

    The means include each row's own label, which suits a table that is
    only described, not trained on; use
    ``ordered_target_encoding`` for a leakage-free training encoding.
    """

    def build() -> DataFrame:
        rows = labelled(train_part)
        return add_target_encodings(rows, TargetEncoder.fit(rows))

    df, _ = store.materialize(spark, layout.train, build, force, store.written_at(spark, layout.train_part))
    return df


def test_stage(
    spark: SparkSession, prepared: dict[str, DataFrame], encoder: FrequencyEncoder, train: DataFrame, layout: Layout, force: bool = False
) -> DataFrame:
    def build() -> DataFrame:
        te = TargetEncoder.fit(train.select(*schema.TARGET_ENCODED_COLUMNS, schema.TARGET))
        return add_target_encodings(build_features(prepared["test_events"], encoder), te)

    newest = max(encoder_inputs_at(spark, layout, "test_events"), store.written_at(spark, layout.train))
    df, _ = store.materialize(spark, layout.test, build, force, newest)
    return df


def run_pipeline(spark: SparkSession, raw_dir: str, out_dir: str, force: bool = False) -> dict[str, DataFrame]:
    """Runs the five stages in order and returns every table written, by name."""
    layout = Layout(out_dir.rstrip("/"))
    prepared = clean_stage(spark, raw_dir, layout, force)
    fitted = frequency_stage(spark, prepared, layout, force)
    encoder = FrequencyEncoder.fit(spark, fitted)
    train_part = train_part_stage(spark, raw_dir, prepared, encoder, layout, force)
    train = encode_train_stage(spark, train_part, layout, force)
    test = test_stage(spark, prepared, encoder, train, layout, force)
    tables = {f"prepared_{s}": prepared[s] for s in schema.SPLITS}
    tables.update(fitted)
    tables.update({"train_part_features": train_part, "train_features": train, "test_features": test})
    return tables


def prepare_feature_tables(
    spark: SparkSession, raw_dir: str, out_dir: str, force: bool = False, size_shuffles: bool = False
) -> DataFrame:
    """Entry point: runs (or resumes) the pipeline and returns ``table_name, rows`` per table written.

    With ``size_shuffles`` the session's shuffle and scan settings are sized
    from the stored size of the raw tables first (see ``session.size_for_input``).
    """
    if size_shuffles:
        names = [*schema.SPLITS, schema.LABELS]
        size_for_input(spark, input_bytes(spark, [table_path(raw_dir, n) for n in names]))
    tables = run_pipeline(spark, raw_dir, out_dir, force)
    # Counting stored tables reads Parquet footers; the counts run side by side.
    with ThreadPoolExecutor(max_workers=8) as pool:
        rows = list(pool.map(lambda df: df.count(), tables.values()))
    return spark.createDataFrame(list(zip(tables, rows)), "table_name string, rows bigint")


def load_labelled_rows(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Reads one or several written train feature tables and keeps rows with a target.

    A path written by this pipeline is read at its newest complete attempt;
    any other path is read as a plain Parquet table.
    """
    if isinstance(paths, str):
        paths = [paths]
    resolved = [store.latest_attempt(spark, p) or p for p in paths]
    return labelled(spark.read.parquet(*resolved))


def frequency_encoder_for(spark: SparkSession, raw_dir: str, folder: str, force: bool = False) -> FrequencyEncoder:
    """Frequency encoder fitted on the cleaned fit splits of ``raw_dir``, stored under ``folder``."""
    fit_rows = union_all([clean_events(read_events(spark, raw_dir, s)) for s in schema.FIT_SPLITS])
    return FrequencyEncoder.fit(spark, fit_frequency_store(spark, fit_rows, folder, force))


__all__ = [
    "Layout",
    "clean_stage",
    "encode_train_stage",
    "fit_frequency_store",
    "frequency_encoder_for",
    "frequency_stage",
    "load_labelled_rows",
    "prepare_feature_tables",
    "run_pipeline",
    "test_stage",
    "train_part_stage",
]

