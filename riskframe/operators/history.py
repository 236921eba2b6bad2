"""Event histories: deliveries merged without copies, sessions rebuilt from gaps, delays of verdicts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe import schema
from riskframe.functions.parsing import epoch_seconds, whole_seconds
from riskframe.operators.quantiles import ranked_by
from riskframe.operators.timeline import DAY, blocked_running_totals
from riskframe.session import cut_lineage


def merge_deliveries(events: DataFrame, window_starts: Mapping[str, str]) -> DataFrame:
    """One row per event of several stacked deliveries, named in ``split``; the last delivery's row stays.

    ``window_starts`` lists the deliveries in order, with the first day each is meant to
    cover. Adds ``event_day``, ``late`` (the event lies before that day) and ``n_rows``,
    the event's rows in all deliveries; the first two are null without a time.
    """
    splits = list(window_starts)
    order = F.array_position(F.array(*map(F.lit, splits)), F.col("split"))
    # Repeated rows of one delivery are copies; the whole row decides so that reruns agree in any case.
    rest = [c for c in events.columns if c not in schema.EVENT_KEYS]
    last = F.max(F.struct(order.alias("_order"), *rest)).alias("_row")
    merged = events.groupBy(*schema.EVENT_KEYS).agg(last, F.count(F.lit(1)).alias("n_rows"))
    start = F.element_at(F.array(*[F.lit(d).cast("timestamp_ntz") for d in window_starts.values()]), F.col("_row._order").cast("int"))
    return merged.select(
        *[c if c in schema.EVENT_KEYS else F.col(f"_row.{c}").alias(c) for c in events.columns],
        F.col(f"_row.{schema.TIME}").cast("date").alias("event_day"),
        (F.col(f"_row.{schema.TIME}") < start).alias("late"),
        "n_rows",
    )


def sessions_from_gaps(events: DataFrame, inactivity: int = 1800) -> DataFrame:
    """Sessions of each customer that end where it is inactive for ``inactivity`` seconds, beside the delivered ones.

    Events without a time are left out. ``same_as_delivered`` says that a session holds
    all timed rows of one delivered session and no others.
    """
    e, session = schema.CUSTOMER, schema.SESSION
    cells = events.where(F.col(schema.TIME).isNotNull()).groupBy(e, epoch_seconds(schema.TIME).alias("s"), session)
    cells = cut_lineage(cells.agg(F.count(F.lit(1)).alias("n"), F.min(schema.TIME).alias("low"), F.max(schema.TIME).alias("high")))
    seconds = cells.select(e, "s").distinct().withColumn("one", F.lit(1).cast("long"))
    day = F.floor(F.col("s") / DAY)
    gaps = blocked_running_totals(seconds, e, ["s"], ["one"], day, prev=("s", F.lit(True)))
    starts = cut_lineage(gaps.select(e, "s", F.coalesce(F.col("s") - F.col("prev_t") >= inactivity, F.lit(True)).cast("long").alias("start")))
    numbered = blocked_running_totals(starts, e, ["s"], ["start"], day).select(e, "s", F.col("cum_start").alias("session_no"))
    parts = cells.join(numbered, [e, "s"]).groupBy(e, "session_no", session)
    parts = cut_lineage(parts.agg(F.sum("n").alias("n"), F.min("low").alias("low"), F.max("high").alias("high")))
    rebuilt = parts.groupBy(e, "session_no").agg(
        F.min("low").alias("session_start"),
        F.max("high").alias("session_end"),
        F.sum("n").alias("n_events"),
        F.count(session).alias("n_delivered"),
        F.sum(F.when(F.col(session).isNull(), F.col("n")).otherwise(0)).alias("n_without_id"),
        F.max(session).alias("only_id"),
    )
    delivered = parts.where(F.col(session).isNotNull()).groupBy(F.col(session).alias("id")).agg(F.sum("n").alias("id_events"))
    same = (F.col("n_delivered") == 1) & (F.col("n_without_id") == 0) & (F.col("id_events") == F.col("n_events"))
    return rebuilt.join(delivered, F.col("only_id") == F.col("id"), "left").select(
        e, "session_no", "session_start", "session_end", "n_events", "n_delivered", "n_without_id", F.coalesce(same, F.lit(False)).alias("same_as_delivered")
    )


def verdict_delays(events: DataFrame, labels: DataFrame, percentiles: Sequence[int] = (50, 90, 95, 99)) -> DataFrame:
    """Per target value, how many seconds after its event a verdict arrives.

    Repeated verdicts count once, corrections by themselves. Verdicts without an event or a
    time are counted in ``n_no_delay``.
    """
    keys = list(schema.EVENT_KEYS)
    times = events.groupBy(*keys).agg(F.max(schema.TIME).alias("event_time"))
    verdicts = labels.select(*keys, schema.TARGET, schema.LABEL_TIME).distinct().join(times, keys, "left")
    delays = cut_lineage(verdicts.select(schema.TARGET, whole_seconds(F.col(schema.LABEL_TIME) - F.col("event_time")).alias("delay")))

    position = lambda p: F.floor(((F.col("n") - 1) * p + 50) / 100)
    ranked = ranked_by(delays, schema.TARGET, "delay", F.array(*map(position, percentiles)))
    found = ranked.groupBy(F.col(schema.TARGET).alias("of")).agg(F.map_from_entries(F.collect_list(F.struct("rank", "value"))).alias("at"))
    counts = delays.groupBy(schema.TARGET).agg(
        F.count("delay").alias("n"),
        F.count_if(F.col("delay").isNull()).alias("n_no_delay"),
        F.avg("delay").alias("mean_delay"),
        F.min("delay").alias("min_delay"),
        F.max("delay").alias("max_delay"),
    )
    return counts.join(found, F.col(schema.TARGET).eqNullSafe(F.col("of")), "left").select(
        schema.TARGET,
        F.col("n").alias("n_labels"),
        "n_no_delay",
        "mean_delay",
        "min_delay",
        *[F.try_element_at("at", position(p)).cast("long").alias(f"p{p}_delay") for p in percentiles],
        "max_delay",
    )
