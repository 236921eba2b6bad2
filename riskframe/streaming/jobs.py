"""Structured Streaming jobs over arriving event and label files.

Every job reads its tables with ``readStream`` (one file per micro-batch),
checkpoints its progress under a fresh folder in the shared checkpoint
folder, runs with an ``availableNow`` trigger until the input is drained, and
returns the final stored table. Restarting a job on the same folder resumes
from the checkpoint: append sinks are exactly-once through the file sink log,
and upsert sinks through ``ChangeLog``, which stores the changed rows of each
micro-batch under its id.

Stateful pieces use Spark's own state store where its operators fit
(running counts, session aggregates, de-duplication). Features that depend on
a customer's ordered history are recomputed per micro-batch for the customers
it touches, from the stored history but only from the earliest arriving time
onward, so a late row corrects exactly the later rows it affects.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskframe import schema
from riskframe.functions.parsing import epoch_seconds, exact_amount, key_text
from riskframe.operators import profiles
from riskframe.operators.cleaning import clean_events
from riskframe.operators.frequency import with_hour
from riskframe.operators.labels import attach_labels, upsert_labels
from riskframe.operators.target import TargetEncoder, target_mean_table
from riskframe.operators.timeline import TimelineSpec, event_timeline
from riskframe.plans import pipeline
from riskframe.session import run_dir
from riskframe.sources import store
from riskframe.sources.tables import read_events, read_labels, table_path
from riskframe.streaming.state import ChangeLog, folders_from, read_batch, read_batches, write_batch_once

# Session setting for the most files that one micro-batch reads; all new ones if it is unset.
FILES_PER_BATCH = "spark.riskframe.filesPerBatch"


def _source_options(spark: SparkSession) -> dict[str, str]:
    most = spark.conf.get(FILES_PER_BATCH, None)
    return {"maxFilesPerTrigger": most} if most else {}


def stream_source(spark: SparkSession, path: str) -> str:
    """A path the file-stream source accepts: a folder as is, a single file through a glob matching only it."""
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isDirectory():
        return path
    return f"{path[:-1]}[{path[-1]}]"


def event_stream(spark: SparkSession, data_dir: str, split: str) -> DataFrame:
    """A raw event split as a stream, with the declared raw schema checked on the stored table."""
    raw_schema = read_events(spark, data_dir, split).schema
    return (
        spark.readStream.schema(raw_schema)
        .options(**_source_options(spark))
        .parquet(stream_source(spark, table_path(data_dir, split)))
    )


def label_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    raw_schema = read_labels(spark, data_dir).schema
    return (
        spark.readStream.schema(raw_schema)
        .options(**_source_options(spark))
        .parquet(stream_source(spark, table_path(data_dir, schema.LABELS)))
    )


def _drain(queries: Sequence[StreamingQuery]) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def _append(df: DataFrame, path: str, checkpoint: str) -> StreamingQuery:
    return (
        df.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start(path)
    )


def _for_each_batch(
    df: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str, mode: str = "append", spread_by: Sequence[str] = ()
) -> StreamingQuery:
    """Hands each micro-batch to ``sink``; ``spread_by`` names columns whose values deal its rows out to partitions of moderate size.

    A sink that sorts needs this: its tasks hold a whole partition, which would otherwise be as large as a stored file makes it.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        if spread_by:
            batch = batch.hint("rebalance", *spread_by)
        batch.persist()
        try:
            sink(batch, batch_id)
        finally:
            batch.unpersist()

    return (
        df.writeStream.foreachBatch(run)
        .option("checkpointLocation", checkpoint)
        .outputMode(mode)
        .trigger(availableNow=True)
        .start()
    )


# ---------------------------------------------------------------- cleaning


def clean_streams(spark: SparkSession, data_dir: str, folder: str, splits: Sequence[str] = schema.SPLITS) -> dict[str, str]:
    """Cleans each split's stream into an append-only table ``<folder>/<split>``."""
    queries, paths = [], {}
    for split in splits:
        path = f"{folder}/{split}"
        queries.append(_append(clean_events(event_stream(spark, data_dir, split), split=split), path, f"{folder}/_checkpoints/{split}"))
        paths[split] = path
    _drain(queries)
    return paths


def stream_clean_events(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Cleaned rows of all four splits, appended exactly once per stored row."""
    folder = folder or run_dir(spark, "stream_clean")
    paths = clean_streams(spark, data_dir, folder)
    out = None
    for split in schema.SPLITS:
        part = spark.read.parquet(paths[split])
        out = part if out is None else out.unionByName(part)
    return out


# ---------------------------------------------------------------- frequency counts


def frequency_keys(df: DataFrame, tables=schema.FREQUENCY_TABLES) -> DataFrame:
    """One ``(table_name, key1, key2)`` row per event and table, keys as text."""
    pairs = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(name).alias("table_name"),
                    key_text(keys[0]).alias("key1"),
                    (key_text(keys[1]) if len(keys) > 1 else F.lit(None).cast("string")).alias("key2"),
                )
                for name, keys in tables.items()
            ]
        )
    ).alias("_k")
    return df.select(pairs).select("_k.*")


def stream_frequency_counts(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Running counts of the sixteen tables over the fit splits, upserted after each micro-batch."""
    folder = folder or run_dir(spark, "stream_frequency")
    arriving = None
    for split in schema.FIT_SPLITS:
        s = with_hour(clean_events(event_stream(spark, data_dir, split)))
        arriving = s if arriving is None else arriving.unionByName(s)
    counts = frequency_keys(arriving).groupBy("table_name", "key1", "key2").agg(F.count(F.lit(1)).alias("freq"))
    table = ChangeLog(spark, f"{folder}/counts", ["table_name", "key1", "key2"])

    def sink(batch: DataFrame, batch_id: int) -> None:
        table.append(batch_id, batch)

    _drain([_for_each_batch(counts, sink, f"{folder}/_checkpoint", mode="update")])
    return table.read()


# ---------------------------------------------------------------- session profiles

SESSION_DIMENSIONS = {
    "n_customers": schema.CUSTOMER,
    "session_unique_event_types": "event_type_nm",
    "session_unique_channel_types": "channel_indicator_type",
    "session_unique_os_types": "operating_system_type",
}


def stream_session_profile(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Per-session profiles of the arriving test events.

    Sums, extremes and times are running aggregates in the state store,
    upserted by session; distinct customers and categories come from a
    de-duplicated stream of (session, dimension, value) triples, so no
    session ever collects its values in one place.
    """
    folder = folder or run_dir(spark, "stream_session")
    events = clean_events(event_stream(spark, data_dir, "test_events"))
    amt = profiles.filled_amount()
    s = epoch_seconds(schema.TIME)
    sums = events.groupBy(schema.SESSION).agg(
        F.count(F.lit(1)).alias("session_num_events"),
        F.sum(exact_amount(amt)).alias("_sum"),
        F.max(amt).alias("session_max_amt"),
        F.min(s).alias("_first"),
        F.max(s).alias("_last"),
    )
    table = ChangeLog(spark, f"{folder}/sessions", [schema.SESSION])

    def sink(batch: DataFrame, batch_id: int) -> None:
        table.append(batch_id, batch)

    triples = events.select(
        schema.SESSION,
        F.explode(F.array(*[F.struct(F.lit(n).alias("dim"), key_text(c).alias("value")) for n, c in SESSION_DIMENSIONS.items()])).alias("_d"),
    ).select(schema.SESSION, "_d.dim", "_d.value").dropDuplicates([schema.SESSION, "dim", "value"])
    distinct_path = f"{folder}/distinct_values"
    _drain(
        [
            _for_each_batch(sums, sink, f"{folder}/_checkpoint_sums", mode="update"),
            _append(triples, distinct_path, f"{folder}/_checkpoint_distinct"),
        ]
    )
    distinct = spark.read.parquet(distinct_path).groupBy(schema.SESSION).pivot("dim", list(SESSION_DIMENSIONS)).agg(
        F.count(F.lit(1))
    )
    latest = table.read()
    cond = latest[schema.SESSION].eqNullSafe(distinct[schema.SESSION])
    joined = latest.join(distinct, cond, "left")
    return joined.select(
        latest[schema.SESSION],
        F.col("n_customers").cast("long"),
        F.col("session_num_events").cast("long"),
        F.col("_sum").cast("double").alias("session_sum_amt"),
        (F.col("_sum").cast("double") / F.col("session_num_events")).alias("session_mean_amt"),
        "session_max_amt",
        (F.col("_last") - F.col("_first")).cast("long").alias("session_duration"),
        *[F.col(n).cast("long").alias(n) for n in list(SESSION_DIMENSIONS)[1:]],
    )


# ---------------------------------------------------------------- labels


def stream_attach_labels(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Arriving train events joined with verdicts that arrive later and may be corrected."""
    folder = folder or run_dir(spark, "stream_labels")
    events_path = f"{folder}/events"
    ev = event_stream(spark, data_dir, "train_events").select(schema.CUSTOMER, schema.EVENT)
    state = ChangeLog(spark, f"{folder}/verdicts", [schema.CUSTOMER, schema.EVENT], order=[schema.LABEL_TIME, schema.TARGET])

    def sink(batch: DataFrame, batch_id: int) -> None:
        state.append(batch_id, upsert_labels(None, batch))

    _drain(
        [
            _append(ev, events_path, f"{folder}/_checkpoint_events"),
            _for_each_batch(label_stream(spark, data_dir), sink, f"{folder}/_checkpoint_labels"),
        ]
    )
    events = spark.read.parquet(events_path)
    verdicts = state.read()
    if verdicts is None:
        return events.select("*", F.lit(None).cast("int").alias(schema.TARGET), F.lit(None).cast("timestamp_ntz").alias(schema.LABEL_TIME))
    return attach_labels(events, verdicts, with_time=True)


# ---------------------------------------------------------------- per-customer history


def recompute_touched(
    spark: SparkSession,
    data_dir: str,
    folder: str,
    split: str,
    features: Callable[[DataFrame], DataFrame],
    context_seconds: int = 7 * 86_400,
) -> DataFrame:
    """Feature rows for a streamed split, kept correct when rows arrive late.

    ``features`` maps a customer's rows to one output row each, looking back
    at most ``context_seconds`` plus one earlier row. Each micro-batch appends
    its cleaned rows to the stored history, which is kept by event day, and for every customer it touched
    recomputes only the rows from that customer's earliest arriving time
    ``m`` onward, with the rows of the preceding ``context_seconds`` and the
    last row before them as context. A later batch that reaches further back
    takes over from its own ``m``: the final table keeps a batch's rows only up
    to the next start of a later batch for that customer.

    In-order streams so recompute only their new rows and read only the days of the context, however long the history is: the
    last row before the context is a customer's last event, of which a log is kept. A late row recomputes what
    it affects. Only where it has no earlier row within the context is one looked up in older days.
    """
    history_dir, out_dir, starts_dir = f"{folder}/history", f"{folder}/features", f"{folder}/starts"
    arriving = clean_events(event_stream(spark, data_dir, split))
    row_schema = arriving.schema
    c, t, e = schema.CUSTOMER, schema.TIME, schema.EVENT
    last_events = ChangeLog(spark, f"{folder}/last_events", [c], order=[t, e])
    last_of = lambda rows: rows.groupBy(c).agg(F.max_by(F.struct(*row_schema.names), F.struct(t, e)).alias("last")).select("last.*")

    def days(least: str, below: str | None = None) -> DataFrame:
        found = folders_from(spark, history_dir, "day", least, below)
        return spark.read.parquet(*found) if found else spark.createDataFrame([], row_schema)

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch_once(batch.withColumn("day", F.to_date(t)), history_dir, batch_id, folders_by=["day"])
        timed = batch.where(F.col(t).isNotNull())
        write_batch_once(timed.groupBy(c).agg(F.min(t).alias("_m")), starts_dir, batch_id)
        last_events.append(batch_id, last_of(timed))
        horizon = F.col("_m") - F.expr(f"INTERVAL {context_seconds} SECONDS")
        starts = read_batch(spark, starts_dir, batch_id).withColumn("_h", horizon)
        untimed = features(batch.where(F.col(t).isNull()))
        first_day = starts.agg(F.min(F.to_date("_h")).cast("string")).first()[0]
        if first_day is None:
            write_batch_once(untimed, out_dir, batch_id)
            return
        recent = days(first_day).join(starts, c).where(F.col(t) >= F.col("_h"))
        context, known = recent, last_events.read(upto=batch_id - 1)
        if known is not None:
            known = known.join(starts, c)
            context = context.unionByName(known.where(F.col(t) < F.col("_h")))
            # Late rows: the customer's last event comes after them, and nothing close stands before.
            late = known.where(F.col(t) >= F.col("_h")).select(c, "_m", "_h").join(recent.where(F.col(t) < F.col("_m")), c, "left_anti")
            if not late.isEmpty():
                last_day = late.agg(F.date_add(F.max(F.to_date("_h")), 1).cast("string")).first()[0]
                before = last_of(days("", last_day).join(late, c).where(F.col(t) < F.col("_h")))
                context = context.unionByName(before.join(starts, c))
        fresh = features(context.drop("_m", "_h")).join(starts.drop("_h"), c).where(F.col(t) >= F.col("_m")).drop("_m")
        write_batch_once(fresh.unionByName(untimed), out_dir, batch_id)

    # Folders by day and each customer's last event are both written from sorted rows.
    _drain([_for_each_batch(arriving, sink, f"{folder}/_checkpoint", spread_by=[c])])
    feats = read_batches(spark, out_dir)
    if feats is None:
        return features(spark.createDataFrame([], row_schema))
    segments = read_batches(spark, starts_dir)
    if segments is None:
        return feats.drop("batch")
    later = W.partitionBy(c).orderBy("batch").rowsBetween(1, W.unboundedFollowing)
    segments = segments.select(c, F.col("batch").cast("long"), "_m", F.min("_m").over(later).alias("_next"))
    timed = feats.where(F.col(t).isNotNull()).join(segments, [c, "batch"]).where(
        (F.col(t) >= F.col("_m")) & (F.col("_next").isNull() | (F.col(t) < F.col("_next")))
    )
    return timed.drop("_m", "_next", "batch").unionByName(feats.where(F.col(t).isNull()).drop("batch"))


def velocity_columns(rows: DataFrame) -> DataFrame:
    tl = event_timeline(rows, TimelineSpec(), windows=("before",))
    return tl.select(schema.CUSTOMER, schema.EVENT, schema.TIME, "time_diff", "cnt_1d", "sum_1d", "mean_1d", "cnt_7d", "sum_7d", "mean_7d")


def stream_velocity_features(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Gap and strictly-earlier trailing activity for arriving test events."""
    folder = folder or run_dir(spark, "stream_velocity")
    return recompute_touched(spark, data_dir, folder, "test_events", velocity_columns)


# ---------------------------------------------------------------- encodings and scores


def static_target_encoder(spark: SparkSession, data_dir: str, folder: str) -> TargetEncoder:
    """Target means fitted on labelled train rows, stored, and reloaded as a static table."""
    from riskframe.plans.jobs import training_rows

    rows = training_rows(spark, data_dir)
    path = f"{folder}/target_means"
    store.write_table(target_mean_table(rows), path)
    return TargetEncoder.from_table(spark, store.read_stored(spark, path), rows, schema.TARGET_ENCODED_COLUMNS)


def stream_encode_test_events(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Arriving test events enriched with static frequency counts, rarity flags and target means."""
    folder = folder or run_dir(spark, "stream_encode")
    frequency = pipeline.frequency_encoder_for(spark, data_dir, f"{folder}/frequency")
    target = static_target_encoder(spark, data_dir, folder)
    arriving = with_hour(clean_events(event_stream(spark, data_dir, "test_events")))
    coded = target.transform(frequency.transform(arriving), suffix="_te")
    out = coded.select(
        schema.CUSTOMER,
        schema.EVENT,
        *frequency.count_columns(),
        *frequency.flag_columns(),
        *[f"{c}_te" for c in schema.TARGET_ENCODED_COLUMNS],
    )
    path = f"{folder}/enriched"
    _drain([_append(out, path, f"{folder}/_checkpoint")])
    return spark.read.parquet(path)


def stream_score_test_events(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Scores arriving test events with a classifier on real-time features (strictly earlier activity).

    The classifier is trained on the first run in ``folder``; later runs load it.
    """
    from riskframe import model

    folder = folder or run_dir(spark, "stream_score")
    scorer = model.stored_realtime(spark, data_dir, f"{folder}/model")

    def score(rows: DataFrame) -> DataFrame:
        return scorer.score(scorer.features(rows)).select(schema.CUSTOMER, schema.EVENT, schema.TIME, "score")

    return recompute_touched(spark, data_dir, folder, "test_events", score)
