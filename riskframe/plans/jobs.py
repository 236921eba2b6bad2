"""Ready-made jobs over a folder of raw tables.

Each job takes a session and the folder holding ``pretrain_events``,
``train_events``, ``pretest_events``, ``test_events`` and ``train_labels``
(one Parquet table each) and returns a DataFrame. Jobs that store tables
write them under a fresh folder inside the session's shared checkpoint folder.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe import schema
from riskframe.functions.parsing import hour_of, key_text, parse_event_time, weekday_of
from riskframe.operators import frequency as freq
from riskframe.operators import profiles, reports
from riskframe.operators.cleaning import clean_events, union_all, validation_failures
from riskframe.operators.frequency_store import FrequencyStore
from riskframe.operators.labels import attach_labels, flag_known_events, labelled, resolve_labels, upsert_labels
from riskframe.operators.target import TargetEncoder, ordered_target_encoding, target_mean_table
from riskframe.operators.timeline import GAP_FLAGS, TimelineSpec, event_timeline
from riskframe.plans import pipeline
from riskframe.operators.quantiles import medians_by
from riskframe.session import cut_lineage, run_dir
from riskframe.sources import store
from riskframe.sources.tables import read_events, read_labels, table_path

# ---------------------------------------------------------------- inputs


def cleaned(spark: SparkSession, data_dir: str, split: str) -> DataFrame:
    """A split with parsed time and leniently cast flag, all rows kept."""
    return clean_events(read_events(spark, data_dir, split))


def resolved_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return resolve_labels(read_labels(spark, data_dir))


def train_with_labels(spark: SparkSession, data_dir: str, clean: bool = False) -> DataFrame:
    """Train events (as stored, or cleaned) with the resolved target attached; unlabelled rows kept."""
    events = cleaned(spark, data_dir, "train_events") if clean else read_events(spark, data_dir, "train_events")
    return attach_labels(events, resolved_labels(spark, data_dir))


def training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled train rows (repeats counting) with the resolved target."""
    return labelled(train_with_labels(spark, data_dir, clean=True))


# ---------------------------------------------------------------- cleaning and labels


def clean_raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleans the four splits into one stored table each and returns them stacked with ``split``."""
    layout = pipeline.Layout(run_dir(spark, "clean"))
    prepared = pipeline.clean_stage(spark, data_dir, layout)
    return union_all([df.select(F.lit(s).alias("split"), *df.columns) for s, df in prepared.items()])


def validate_raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed checks of every raw row, written to a quarantine table and read back."""
    failures = union_all([validation_failures(read_events(spark, data_dir, s), s) for s in schema.SPLITS])
    path = f"{run_dir(spark, 'quarantine')}/failures"
    return spark.read.parquet(store.write_table(failures, path))


def resolve_event_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """One verdict per labelled event with repeat, conflict and orphan flags."""
    events = read_events(spark, data_dir, "train_events")
    return flag_known_events(resolved_labels(spark, data_dir), events).select(
        schema.CUSTOMER, schema.EVENT, schema.TARGET, schema.LABEL_TIME, "n_rows", "conflicting", "has_event"
    )


def attach_event_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every train event with its resolved verdict and verdict time (null when unlabelled)."""
    events = read_events(spark, data_dir, "train_events").select(schema.CUSTOMER, schema.EVENT)
    return attach_labels(events, resolved_labels(spark, data_dir), with_time=True)


def merge_late_labels(spark: SparkSession, data_dir: str, batch_days: int = 7, repeat_each: int = 1) -> DataFrame:
    """Applies the verdicts in ``label_dttm`` batches to a stored state table, then attaches it.

    Each batch is upserted into a new version of the state table, read back
    before the next batch; applying a batch twice changes nothing.
    """
    labels = read_labels(spark, data_dir)
    bounds = labels.agg(F.min(schema.LABEL_TIME).alias("lo"), F.max(schema.LABEL_TIME).alias("hi")).first()
    folder = run_dir(spark, "label_state")
    state = None
    if bounds["lo"] is not None:
        start = datetime.datetime.combine(bounds["lo"].date(), datetime.time())
        step = datetime.timedelta(days=batch_days)
        i = 0
        while start <= bounds["hi"]:
            end = start + step
            batch = labels.where((F.col(schema.LABEL_TIME) >= F.lit(start)) & (F.col(schema.LABEL_TIME) < F.lit(end)))
            for _ in range(repeat_each):
                path = f"{folder}/v{i:04d}"
                state = spark.read.parquet(store.write_table(upsert_labels(state, batch), path))
                i += 1
            start = end
    events = read_events(spark, data_dir, "train_events").select(schema.CUSTOMER, schema.EVENT)
    if state is None:
        return events.select("*", F.lit(None).cast("int").alias(schema.TARGET), F.lit(None).cast("timestamp_ntz").alias(schema.LABEL_TIME))
    return attach_labels(events, state, with_time=True)


# ---------------------------------------------------------------- timeline features


def _timeline(spark: SparkSession, data_dir: str, split: str = "train_events", **kw) -> DataFrame:
    return event_timeline(cleaned(spark, data_dir, split), TimelineSpec(), **kw)


def customer_velocity_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar parts, gap, speed flags and trailing activity as of the previous event."""
    tl = _timeline(spark, data_dir, windows=("previous_event",))
    return tl.select(
        schema.CUSTOMER,
        schema.EVENT,
        schema.TIME,
        hour_of(schema.TIME).alias("hour"),
        weekday_of(schema.TIME).alias("weekday"),
        "time_diff",
        *[(F.col("time_diff") < lim).cast("tinyint").alias(n) for n, lim in GAP_FLAGS.items()],
        "cnt_1d",
        "sum_1d",
        "mean_1d",
        "cnt_7d",
        "sum_7d",
        "mean_7d",
    )


def _trailing(spark: SparkSession, data_dir: str, mode: str) -> DataFrame:
    tl = _timeline(spark, data_dir, windows=(mode,))
    return tl.select(schema.CUSTOMER, schema.EVENT, schema.TIME, "cnt_1d", "sum_1d", "mean_1d", "cnt_7d", "sum_7d", "mean_7d")


def trailing_window_stats_inclusive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing day and week activity in (t - p, t], same-time events included."""
    return _trailing(spark, data_dir, "inclusive")


def trailing_window_stats_before(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing day and week activity in (t - p, t): strictly earlier events only."""
    return _trailing(spark, data_dir, "before")


def burst_ratio_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fast events of the whole session over the customer's earlier fast events."""
    tl = _timeline(spark, data_dir, fast_flag=("fast", GAP_FLAGS["td_lt_1m"]))
    tl = tl.withColumn("td_lt_1m", (F.col("time_diff") < GAP_FLAGS["td_lt_1m"]).cast("long"))
    sess = tl.groupBy(schema.SESSION).agg(F.coalesce(F.sum("td_lt_1m"), F.lit(0)).alias("session_fast"))
    rows = profiles.attach_by_key(tl, sess, schema.SESSION)
    ratio = F.when(F.col(schema.TIME).isNotNull() & (F.col("prior_fast") > 0), F.col("session_fast") / F.col("prior_fast"))
    return rows.select(
        schema.CUSTOMER,
        schema.EVENT,
        schema.SESSION,
        F.col("session_fast").cast("long"),
        F.col("prior_fast").cast("long"),
        ratio.alias("fast_ops_ratio"),
    )


def global_gap_statistics(spark: SparkSession, data_dir: str, median: str = "exact") -> DataFrame:
    """Dataset-wide count, mean, median and maximum of the gap to the previous event."""
    return profiles.gap_statistics(_timeline(spark, data_dir), median=median)


def approx_global_gap_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``global_gap_statistics`` with a bounded-memory median sketch."""
    tl = _timeline(spark, data_dir)
    n = tl.agg(F.count("time_diff")).first()[0]
    g = F.col("time_diff")
    frac = reports._sketch_fraction(n, (n - 1) // 2) if n else 0.5
    return tl.agg(
        F.count(g).alias("n_gaps"),
        F.avg(g).alias("mean_time_diff"),
        F.percentile_approx(g, frac, 10_000).cast("double").alias("median_time_diff"),
        F.max(g).cast("long").alias("max_time_diff"),
    )


def customer_gap_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-customer count, mean, median and maximum of the gap to the previous event."""
    return profiles.gap_statistics(_timeline(spark, data_dir), by=[schema.CUSTOMER])


def time_gap_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and median gap per target value; a customer's first event has no gap."""
    tl = cut_lineage(event_timeline(train_with_labels(spark, data_dir, clean=True), TimelineSpec()).select(schema.TARGET, "gap"))
    agg = tl.groupBy(schema.TARGET).agg(F.count("gap").alias("n_gaps"), F.avg("gap").alias("mean_time_diff"))
    med = medians_by(tl, schema.TARGET, "gap")
    return agg.join(med, agg[schema.TARGET].eqNullSafe(med[schema.TARGET]), "left").select(
        agg[schema.TARGET], "n_gaps", "mean_time_diff", F.col("gap_median").alias("median_time_diff")
    )


def approx_time_gap_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per target value: exact gap count and mean, sketch median."""
    tl = event_timeline(train_with_labels(spark, data_dir, clean=True), TimelineSpec())
    return reports.approx_median_by(tl, schema.TARGET, "gap", ("n_gaps", "mean_time_diff", "median_time_diff"))


# ---------------------------------------------------------------- profiles


def customer_amount_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: events and mean, sample deviation and maximum of the zero-filled amount."""
    return profiles.customer_amount_profile(read_events(spark, data_dir, "train_events"))


def amount_zscore_standard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event: the amount against its customer's profile, in both score forms, and the log amount."""
    scored = profiles.amount_scores(read_events(spark, data_dir, "train_events"))
    return scored.select(
        schema.CUSTOMER, schema.EVENT, "amt", "mean_amt", "std_amt", "amt_zscore", "amt_zscore_standard", "log_amt"
    )


def device_risk_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event: missing-device flags and VoIP, remote-control and rooted-device flags."""
    df = read_events(spark, data_dir, "train_events")
    return df.select(schema.CUSTOMER, schema.EVENT, *profiles.device_flag_columns(raw_compromised=True))


def session_profile(spark: SparkSession, data_dir: str, median: str = "exact", split: str = "train_events") -> DataFrame:
    """One row per session id (null ids pooled): counts, amounts, duration, mean gap, diversity."""
    tl = _timeline(spark, data_dir, split=split)
    return profiles.session_stats(tl, median=median, with_customers=True).select(
        schema.SESSION,
        F.col("n_customers").cast("long"),
        "session_num_events",
        "session_sum_amt",
        "session_mean_amt",
        "session_median_amt",
        "session_max_amt",
        F.col("session_duration").cast("long"),
        "session_avg_time_diff",
        "session_unique_event_types",
        "session_unique_channel_types",
        "session_unique_os_types",
    )


def approx_session_median_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per session: exact count and sum, sketch median of the zero-filled amount."""
    df = read_events(spark, data_dir, "train_events")
    amt = profiles.filled_amount()
    return df.groupBy(schema.SESSION).agg(
        F.count(F.lit(1)).alias("session_num_events"),
        profiles.exact_sum(amt).alias("session_sum_amt"),
        F.percentile_approx(amt, 0.5, 10_000).cast("double").alias("session_median_amt"),
    )


def _rows_with_sessions(df: DataFrame) -> DataFrame:
    amt = profiles.filled_amount()
    sess = df.groupBy(schema.SESSION).agg(
        F.count(F.lit(1)).alias("session_num_events"), profiles.exact_sum(amt).alias("session_sum_amt")
    )
    return profiles.attach_by_key(df, sess, schema.SESSION)


def customer_session_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: event-weighted mean and maximum of its sessions' sizes and amount sums."""
    rows = _rows_with_sessions(read_events(spark, data_dir, "train_events"))
    return profiles.customer_session_stats(rows)


def customer_profile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per customer: activity span, amount and session profile, fraud history."""
    rows = _rows_with_sessions(train_with_labels(spark, data_dir, clean=True))
    t = F.col(schema.TARGET)
    return rows.groupBy(schema.CUSTOMER).agg(
        F.count(F.lit(1)).alias("num_events"),
        F.min(schema.TIME).alias("first_event_dttm"),
        F.max(schema.TIME).alias("last_event_dttm"),
        *profiles.amount_profile_aggs()[1:],
        F.avg("session_num_events").alias("cust_avg_num_events_per_session"),
        F.max("session_num_events").alias("cust_max_num_events_per_session"),
        F.count(t).alias("labelled_events"),
        F.count_if(t == 1).alias("fraud_count"),
    )


# ---------------------------------------------------------------- frequency encodings


def _fit_rows(spark: SparkSession, data_dir: str, splits=schema.FIT_SPLITS) -> DataFrame:
    return freq.with_hour(union_all([cleaned(spark, data_dir, s) for s in splits]))


def fit_frequency_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fits and stores the sixteen tables; returns them as ``table_name, key1, key2, freq``."""
    folder = run_dir(spark, "frequency")
    fitted = pipeline.fit_frequency_store(spark, union_all([cleaned(spark, data_dir, s) for s in schema.FIT_SPLITS]), folder)
    return freq.long_from_tables(schema.FREQUENCY_TABLES, fitted)


def _fitted_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return freq.to_text_form(freq.fit_frequencies_long(_fit_rows(spark, data_dir)))


def rarity_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table: keys, nearest-rank 5% threshold of the per-key counts, rare keys."""
    return freq.rarity_thresholds(_fitted_text(spark, data_dir))


def approx_rarity_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rarity thresholds read from a quantile sketch of the per-key counts."""
    return freq.approx_rarity_thresholds(_fitted_text(spark, data_dir))


def rare_category_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every key counted strictly below its table's threshold, with the flag it sets."""
    text = _fitted_text(spark, data_dir)
    return freq.rare_keys(text, freq.rarity_thresholds(text))


def apply_frequency_encodings(spark: SparkSession, data_dir: str, split: str = "pretest_events") -> DataFrame:
    """The sixteen fitted counts and rarity flags on every row of a split."""
    encoder = pipeline.frequency_encoder_for(spark, data_dir, run_dir(spark, "frequency"))
    rows = freq.with_hour(cleaned(spark, data_dir, split))
    coded = encoder.transform(rows)
    return coded.select(schema.CUSTOMER, schema.EVENT, *encoder.count_columns(), *encoder.flag_columns())


def fit_frequencies_on_file_heads(spark: SparkSession, data_dir: str, n: int = 1_000_000) -> DataFrame:
    """The sixteen tables fitted on the first ``n`` stored rows of each fit split."""
    heads = [clean_events(freq.file_heads(spark, table_path(data_dir, s), n)) for s in schema.FIT_SPLITS]
    return freq.to_text_form(freq.fit_frequencies_long(freq.with_hour(union_all(heads))))


def incremental_frequency_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tables fitted on pretrain and train, then pretest merged in (twice: the rerun adds nothing)."""
    fs = FrequencyStore(spark, run_dir(spark, "frequency_store"))
    for split in ("pretrain_events", "train_events", "pretest_events", "pretest_events"):
        fs.merge(split, freq.with_hour(cleaned(spark, data_dir, split)))
    return freq.long_from_tables(schema.FREQUENCY_TABLES, fs.tables())


# ---------------------------------------------------------------- target encodings


def fit_target_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain target mean per value of the four encoded columns, and the prior."""
    return target_mean_table(training_rows(spark, data_dir))


def _test_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_events(spark, data_dir, "test_events")


def apply_target_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plain target means fitted on labelled train rows, on every test row."""
    te = TargetEncoder.fit(training_rows(spark, data_dir))
    out = te.transform(_test_rows(spark, data_dir), alpha=0, suffix="_te")
    return out.select(schema.CUSTOMER, schema.EVENT, *[f"{c}_te" for c in schema.TARGET_ENCODED_COLUMNS])


def smoothed_target_encoding(spark: SparkSession, data_dir: str, alpha: float = 50) -> DataFrame:
    """Target means shrunk toward the prior with weight ``alpha``, on every test row."""
    te = TargetEncoder.fit(training_rows(spark, data_dir))
    out = te.transform(_test_rows(spark, data_dir), alpha=alpha, suffix="_ste")
    return out.select(schema.CUSTOMER, schema.EVENT, *[f"{c}_ste" for c in schema.TARGET_ENCODED_COLUMNS])


def ordered_target_encoding_job(spark: SparkSession, data_dir: str, alpha: float = 50) -> DataFrame:
    """Leakage-free smoothed encoding of each labelled train row from earlier rows only."""
    rows = training_rows(spark, data_dir)
    enc = ordered_target_encoding(rows, alpha=alpha)
    return enc.select(schema.CUSTOMER, schema.EVENT, schema.TARGET, *[f"{c}_ote" for c in schema.TARGET_ENCODED_COLUMNS])


# ---------------------------------------------------------------- pipeline entry points


def _pipeline_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return pipeline.run_pipeline(spark, data_dir, run_dir(spark, "pipeline"))


def prepare_feature_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs the five pipeline stages into a fresh folder; one row per table written."""
    return pipeline.prepare_feature_tables(spark, data_dir, run_dir(spark, "pipeline"))


def build_train_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every train event with its label and the 75 feature columns."""
    return _pipeline_tables(spark, data_dir)["train_part_features"]


def encode_train_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model-ready train table: labelled rows with the four target encodings."""
    return _pipeline_tables(spark, data_dir)["train_features"]


def build_test_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every test event with the feature columns and train-fitted target encodings."""
    return _pipeline_tables(spark, data_dir)["test_features"]


def load_labelled_train_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reads the written train feature table back and keeps rows with a target."""
    out = run_dir(spark, "pipeline")
    pipeline.run_pipeline(spark, data_dir, out)
    return pipeline.load_labelled_rows(spark, pipeline.Layout(out).train)


# ---------------------------------------------------------------- reports


def _report_input(spark: SparkSession, data_dir: str) -> DataFrame:
    return train_with_labels(spark, data_dir, clean=False)


def table_shape_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.table_shape(_report_input(spark, data_dir))


def null_count_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.null_counts(_report_input(spark, data_dir))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.class_balance(_report_input(spark, data_dir))


def amount_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.describe(read_events(spark, data_dir, "train_events"), schema.AMOUNT)


def approx_amount_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.describe(read_events(spark, data_dir, "train_events"), schema.AMOUNT, approx=True)


def amount_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.stats_by_class(_report_input(spark, data_dir))


def fraud_rate_by_mcc(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.target_rate(_report_input(spark, data_dir), "mcc_code")


def fraud_rate_by_event_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.target_rate(_report_input(spark, data_dir), "event_type_nm")


def fraud_rate_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.target_rate(_report_input(spark, data_dir), hour_of(parse_event_time(schema.TIME)), "hour")


def fraud_rate_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.target_rate(_report_input(spark, data_dir), weekday_of(parse_event_time(schema.TIME)), "weekday")


def fraud_rate_by_risk_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.target_rate_by_flags(_report_input(spark, data_dir))


def customer_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    activity = reports.entity_activity(_report_input(spark, data_dir))
    return reports.summarize(activity, ["num_events", "fraud_count"])


def category_fraud_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.category_rates(_report_input(spark, data_dir))


def profiling_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """All profiling reports of the train window in one long table.

    Columns: ``report``, ``item`` (the group or column the figure is about),
    ``metric`` and ``value`` (as double).
    """
    # Stored: the reports read it some twenty times.
    df = cut_lineage(_report_input(spark, data_dir))
    parts = []

    def add(name: str, frame: DataFrame, item: str | None, metrics: list[str]) -> None:
        item_col = key_text(item) if item else F.lit(None).cast("string")
        parts.append(
            frame.select(
                F.lit(name).alias("report"),
                item_col.alias("item"),
                F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in metrics])).alias("_m"),
            ).select("report", "item", "_m.metric", "_m.value")
        )

    add("table_shape", reports.table_shape(df), "column_name", ["position", "n_rows"])
    add("null_count", reports.null_counts(df), "column_name", ["null_count", "null_share"])
    add("class_balance", reports.class_balance(df), schema.TARGET, ["len", "ratio"])
    add("amount_summary", reports.describe(df, schema.AMOUNT), "statistic", ["value"])
    add("amount_by_class", reports.stats_by_class(df), schema.TARGET, ["n_rows", "mean_amt", "median_amt"])
    add("fraud_rate_by_mcc", reports.target_rate(df, "mcc_code"), "mcc_code", ["len", "fraud_rate", "position"])
    add("fraud_rate_by_event_type", reports.target_rate(df, "event_type_nm"), "event_type_nm", ["len", "fraud_rate", "position"])
    add("fraud_rate_by_hour", reports.target_rate(df, hour_of(parse_event_time(schema.TIME)), "hour"), "hour", ["len", "fraud_rate", "position"])
    add(
        "fraud_rate_by_weekday",
        reports.target_rate(df, weekday_of(parse_event_time(schema.TIME)), "weekday"),
        "weekday",
        ["len", "fraud_rate", "position"],
    )
    flags = reports.target_rate_by_flags(df).withColumn("item", F.concat_ws("=", "flag", key_text("value")))
    add("fraud_rate_by_risk_flag", flags, "item", ["count", "fraud_rate", "position"])
    add("customer_activity", reports.summarize(reports.entity_activity(df), ["num_events", "fraud_count"]), "statistic", ["num_events", "fraud_count"])
    return union_all(parts)




def realtime_features(spark: SparkSession, data_dir: str, split: str = "test_events") -> DataFrame:
    """Per-event features from strictly earlier activity and train-fitted tables only.

    The inputs of the real-time scorer: calendar parts, gap and gap flags,
    trailing one-day and seven-day activity before the event, log amount,
    device flags, the sixteen frequency counts and rarity flags, and the four
    target means fitted on labelled train rows. No value depends on a later
    event, so the same rows can be computed as events arrive.
    """
    from riskframe.model import realtime_features as features
    from riskframe.streaming.jobs import static_target_encoder

    folder = run_dir(spark, "realtime_features")
    encoder = pipeline.frequency_encoder_for(spark, data_dir, f"{folder}/frequency")
    target = static_target_encoder(spark, data_dir, folder)
    return target.transform(features(cleaned(spark, data_dir, split), encoder), suffix="_te")
