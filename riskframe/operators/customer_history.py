"""What was known about a customer at the time of an event: fraud verdicts so far, and how new its values are.

Both count only what lies strictly before the event. A busy customer's running totals are kept per
day (see ``timeline.blocked_running_totals``), so that no task holds all of its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe import schema
from riskframe.functions.parsing import epoch_seconds, key_text
from riskframe.operators.timeline import DAY, blocked_running_totals, busy_entities, split_by_activity
from riskframe.session import cut_lineage

NOVELTY_COLUMNS = ("mcc_code", "channel_indicator_type", "operating_system_type", "timezone", "browser_language", "device_system_version")

# A span of seconds is covered by aligned blocks of 1, 16, 256 ... seconds; the largest last 8.5 years.
BLOCK_BASE = 16
BLOCK_LEVELS = 8
# A customer with more rows than this is spread over several tasks.
BUSY = 10_000


def _covering_blocks(first: Column, last: Column) -> Column:
    """The few aligned blocks, as (level, block), that make up the seconds from ``first`` to ``last``."""

    def between(start: Column, end: Column) -> Column:
        return F.when(start < end, F.sequence(start, end - 1)).otherwise(F.array().cast("array<bigint>"))

    def whole_blocks(level: int) -> tuple[Column, Column]:
        size = BLOCK_BASE**level
        return F.ceil(first / size).cast("long"), F.floor((last + 1) / size).cast("long")

    def own_blocks(level: int) -> Column:
        start, end = whole_blocks(level)
        blocks = between(start, end)
        if level + 1 < BLOCK_LEVELS:
            # What larger blocks cover is left to them.
            inner_start, inner_end = (b * BLOCK_BASE for b in whole_blocks(level + 1))
            blocks = F.when(inner_start < inner_end, F.concat(between(start, inner_start), between(inner_end, end))).otherwise(blocks)
        return F.transform(blocks, lambda block: F.struct(F.lit(level).alias("level"), block.alias("block")))

    return F.concat(*map(own_blocks, range(BLOCK_LEVELS)))


def _replaced_frauds(verdicts: DataFrame, moments: DataFrame) -> DataFrame:
    """Per customer and second, the latest fraud verdict that still stood then and was replaced later."""
    c = schema.CUSTOMER
    spans = verdicts.where("fraud = 1 and until > s").select(c, schema.LABEL_TIME, F.explode(_covering_blocks(F.col("s") + 1, F.col("until"))).alias("b"))
    spans = cut_lineage(spans.groupBy(c, "b.level", "b.block").agg(F.max(schema.LABEL_TIME).alias("replaced")))
    levels = F.array(*[F.struct(F.lit(k).alias("level"), F.floor(F.col("s") / BLOCK_BASE**k).alias("block")) for k in range(BLOCK_LEVELS)])
    places = moments.join(spans.select(c).distinct(), c, "left_semi").select(c, "s", F.explode(levels).alias("b")).select(c, "s", "b.level", "b.block")
    return places.join(spans, [c, "level", "block"]).groupBy(c, "s").agg(F.max("replaced").alias("replaced"))


def verdict_history(events: DataFrame, labels: DataFrame) -> DataFrame:
    """Adds what the customer's verdicts recorded strictly before each event said at that time.

    ``known_verdicts`` counts the operations with a verdict, ``known_frauds`` those whose latest
    verdict was fraud, and ``last_fraud_dttm`` is when the latest of these was recorded. A
    correction counts from its own time on. On equal times the larger target holds, and
    repeated verdicts change nothing. Event times have whole seconds; events without one get nulls.
    """
    c, recorded = schema.CUSTOMER, schema.LABEL_TIME
    verdicts = labels.groupBy(*schema.EVENT_KEYS, recorded).agg(F.coalesce(F.max(schema.TARGET) == 1, F.lit(False)).cast("long").alias("fraud"))
    verdicts = verdicts.withColumn("s", epoch_seconds(recorded))
    same_event = Window.partitionBy(*schema.EVENT_KEYS).orderBy(recorded)
    verdicts = cut_lineage(
        verdicts.select("*", F.lag("fraud").over(same_event).alias("before"), F.lead("s").over(same_event).alias("until"))
    )
    changes = verdicts.groupBy(c, "s").agg(
        F.count_if(F.col("before").isNull()).alias("verdicts"),
        F.sum(F.col("fraud") - F.coalesce("before", F.lit(0))).alias("frauds"),
        F.max(F.when((F.col("fraud") == 1) & F.col("until").isNull(), F.col(recorded))).alias("standing"),
    )
    rows = events.withColumn("_s", epoch_seconds(schema.TIME))
    moments = cut_lineage(rows.where("_s is not null").select(c, F.col("_s").alias("s")).distinct())
    none = F.lit(0).cast("long")
    points = changes.withColumn("change", F.lit(1)).unionByName(
        moments.select(c, "s", none.alias("verdicts"), none.alias("frauds"), F.lit(None).cast("timestamp_ntz").alias("standing"), F.lit(0).alias("change"))
    )
    # An event comes before the changes of its own second.
    known = blocked_running_totals(
        points, c, ["s", "change"], ["verdicts", "frauds"], F.floor(F.col("s") / DAY), prev=("standing", F.col("standing").isNotNull())
    )
    known = known.where("change = 0").join(_replaced_frauds(verdicts, moments), [c, "s"], "left")
    known = cut_lineage(
        known.select(
            c,
            F.col("s").alias("_s"),
            F.col("cum_verdicts").alias("known_verdicts"),
            F.col("cum_frauds").alias("known_frauds"),
            F.greatest("prev_t", "replaced").alias("last_fraud_dttm"),
        )
    )
    return rows.join(known, [c, "_s"], "left").select(*events.columns, "known_verdicts", "known_frauds", "last_fraud_dttm")


def value_novelty(events: DataFrame, history: DataFrame, columns: Sequence[str] = NOVELTY_COLUMNS, busy: int = BUSY) -> DataFrame:
    """Adds ``prior_events``, the customer's rows in ``history`` before each event, and per column ``<column>_prior``.

    The latter counts those rows that hold the event's own value; it is null where that is null. Events
    without a time get nulls and count for no other event. Only customers with more than ``busy`` rows
    are counted value by value; the rows of all others move once.
    """
    c = schema.CUSTOMER
    many = cut_lineage(busy_entities(events.select(c).unionByName(history.select(c)), c, busy))
    (events, other_events), (history, other_history) = (split_by_activity(df, many, c, schema.TIME) for df in (events, history))
    return _usual_novelty(events, history, columns).unionByName(_spread_novelty(other_events, other_history, columns))


def _usual_novelty(events: DataFrame, history: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``value_novelty`` where no customer has many rows: windows over the rows of each, which are shuffled by customer once."""
    c = schema.CUSTOMER
    past = history.select(c, schema.TIME, *columns).withColumn("_n", F.lit(1))
    # Events are places to read the counts at, with nothing to add to them.
    rows = events.withColumn("_n", F.lit(0)).unionByName(past, allowMissingColumns=True).withColumn("_s", epoch_seconds(schema.TIME)).repartition(c)

    def before(*keys: str) -> Column:
        earlier = Window.partitionBy(c, *keys).orderBy("_s").rangeBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("_n").over(earlier), F.lit(0)).cast("long")

    counts = [F.when(F.col(column).isNotNull(), before(column)).alias(f"{column}_prior") for column in columns]
    return rows.select("*", before().alias("prior_events"), *counts).where("_n = 0").drop("_n", "_s")


def _spread_novelty(events: DataFrame, history: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``value_novelty`` for any rows, without a window over all rows of a customer. All columns are counted in one pass."""
    c = schema.CUSTOMER

    def named(column: str) -> Column:
        return F.concat(F.lit(f"{column}="), key_text(column))

    def values(df: DataFrame) -> DataFrame:
        stacked = F.explode(F.array_compact(F.array(F.lit(""), *map(named, columns)))).alias("value")
        return df.select(c, epoch_seconds(schema.TIME).alias("s"), stacked).where("s is not null")

    # Events outside the history are places to read the totals at, with nothing to add to them.
    places = values(events).distinct().withColumn("n", F.lit(0).cast("long"))
    counts = values(history).groupBy(c, "s", "value").agg(F.count(F.lit(1)).alias("n"))
    counts = cut_lineage(counts.unionByName(places).groupBy(c, "s", "value").agg(F.sum("n").alias("n")))
    totals = blocked_running_totals(counts, [c, "value"], ["s"], ["n"], F.floor(F.col("s") / DAY))
    entry = F.struct("value", (F.col("cum_n") - F.col("n")).alias("prior"))
    prior = cut_lineage(totals.groupBy(c, F.col("s").alias("_s")).agg(F.map_from_entries(F.collect_list(entry)).alias("_prior")))
    rows = events.withColumn("_s", epoch_seconds(schema.TIME)).join(prior, [c, "_s"], "left")
    return rows.select(
        *events.columns,
        F.try_element_at("_prior", F.lit("")).alias("prior_events"),
        *[F.try_element_at("_prior", named(column)).alias(f"{column}_prior") for column in columns],
    )
