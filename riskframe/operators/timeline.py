"""Per-customer event timelines: gaps, speed flags, trailing windows, running counts.

Most customers have few events. Their rows are shuffled by customer once, and windows over a
customer's own rows give all columns.

Design for skew. One customer may own a large share of all events, so nothing is a window over
all of a busy customer's rows (more than ``TimelineSpec.busy``):

1. Rows are shuffled by (customer, second) only. Same-second events get their
   rank there.
2. Beside them, narrow *points* say when an event happens and when it leaves each
   trailing window. They are summed per second within (customer, block), a block
   being at least as long as the longest window. Amount sums run in decimal, so
   what has left can be taken off exactly.
3. What a block needs to know of earlier ones, the last second before it and the
   number of fast events, comes from a small table of blocks.
4. The results per second are joined back to the rows on (customer, second).

All steps are built-in DataFrame operations: shuffles, sorts, windows and
aggregates that Spark spills as needed.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from riskframe import schema
from riskframe.functions.parsing import epoch_seconds, exact_amount
from riskframe.session import cut_lineage

DAY = 86_400
DEFAULT_PERIODS: Mapping[str, int] = {"1d": DAY, "7d": 7 * DAY}
# Gap flags of the feature set: name -> strict upper bound in seconds.
GAP_FLAGS: Mapping[str, int] = {"td_lt_10s": 10, "td_lt_1m": 60, "td_lt_5m": 300, "td_lt_30m": 1800}

WINDOW_MODES = ("inclusive", "before", "previous_event")


@dataclass(frozen=True)
class TimelineSpec:
    """Column names and options of a timeline computation."""

    entity: str = schema.CUSTOMER
    order_id: str = schema.EVENT
    time: str = schema.TIME
    amount: str = schema.AMOUNT
    periods: Mapping[str, int] = field(default_factory=lambda: dict(DEFAULT_PERIODS))
    block_seconds: int = DAY
    amount_scale: int = 2
    # A customer with more events than this is spread over several tasks.
    busy: int = 1_000


def blocked_running_totals(
    points: DataFrame,
    entity: str | Sequence[str],
    order: Sequence[str | Column],
    weights: Sequence[str],
    block: Column,
    prev: tuple[str, Column] | None = None,
    coarser: Sequence[Callable[[Column], Column]] = (),
) -> DataFrame:
    """Running totals of ``weights`` per entity in ``order``, split into blocks.

    ``block`` must be non-decreasing along ``order`` within an entity. Each
    output row gets ``cum_<w>``: the sum of ``w`` over all rows of its entity up
    to and including itself. With ``prev=(t, condition)`` it also gets
    ``prev_t``: the largest ``t`` among earlier rows meeting ``condition``.
    Rows are only ever grouped by (entity, block), and the small block table by
    entity, so one large entity is spread over many tasks (a two-level prefix sum).

    Where an entity may have very many blocks, ``coarser`` adds levels: each function
    turns a block of the level below into the larger block that holds it, in the same order.
    It can't be combined with ``prev``.
    """
    if coarser and prev is not None:
        raise ValueError("coarser blocks can't be combined with prev")
    ents = [entity] if isinstance(entity, str) else list(entity)
    # A null entity (for instance a null category value) is a group of its own. With nulls spelt out,
    # the windows and the join below have the same keys, so that the rows are shuffled once.
    types = {k: points.schema[k].dataType for k in ents}
    spelt = {f"_key{i}": F.coalesce(F.col(k), F.lit("0").cast(types[k])) for i, k in enumerate(ents)}
    spelt |= {f"_null{i}": F.col(k).isNull() for i, k in enumerate(ents)}
    keys = [*spelt, "_blk"]
    pts = points.withColumn("_blk", block)
    local_w = W.partitionBy(*keys).orderBy(*order)
    run = local_w.rowsBetween(W.unboundedPreceding, W.currentRow)
    local_cols = [F.sum(w).over(run).alias(f"_loc_{w}") for w in weights]
    if prev is not None:
        t, cond = prev
        earlier = local_w.rowsBetween(W.unboundedPreceding, -1)
        local_cols.append(F.max(F.when(cond, F.col(t))).over(earlier).alias("_loc_prev"))
    local = pts.withColumns(spelt).select("*", *local_cols)

    block_aggs = [F.sum(w).alias(f"_bs_{w}") for w in weights]
    if prev is not None:
        block_aggs.append(F.max(F.when(prev[1], F.col(prev[0]))).alias("_bmax"))
    blocks = pts.groupBy(*ents, "_blk").agg(*block_aggs)
    if coarser:
        inner = cut_lineage(blocks.withColumnRenamed("_blk", "_inner"))
        sums = [f"_bs_{w}" for w in weights]
        totals = blocked_running_totals(inner, ents, ["_inner"], sums, coarser[0](F.col("_inner")), coarser=coarser[1:])
        off_cols = [(F.col(f"cum_{s}") - F.col(s)).alias(f"_off_{w}") for s, w in zip(sums, weights)]
        offsets = totals.select(*ents, F.col("_inner").alias("_blk"), *off_cols)
    else:
        before = W.partitionBy(*ents).orderBy("_blk").rowsBetween(W.unboundedPreceding, -1)
        off_cols = [F.sum(f"_bs_{w}").over(before).alias(f"_off_{w}") for w in weights]
        if prev is not None:
            off_cols.append(F.max("_bmax").over(before).alias("_off_prev"))
        offsets = blocks.select(*ents, "_blk", *off_cols)

    offsets = offsets.withColumns(spelt).drop(*ents)
    joined = local.join(offsets, keys, "left").select(*local.columns, *[c for c in offsets.columns if c.startswith("_off_")])
    out_cols = [
        (F.coalesce(F.col(f"_off_{w}"), F.lit(0).cast(joined.schema[f"_loc_{w}"].dataType)) + F.col(f"_loc_{w}")).alias(
            f"cum_{w}"
        )
        for w in weights
    ]
    drop = [*keys, *[f"_loc_{w}" for w in weights], *[f"_off_{w}" for w in weights]]
    if prev is not None:
        out_cols.append(F.coalesce(F.col("_loc_prev"), F.col("_off_prev")).alias("prev_t"))
        drop += ["_loc_prev", "_off_prev"]
    return joined.select("*", *out_cols).drop(*drop)


def _ranked_rows(df: DataFrame, spec: TimelineSpec) -> DataFrame:
    """Rows with their second ``_s`` and their rank ``_j`` among the customer's same-second rows.

    Rows without a time have no such rank. ``_spread``, 0 for all others, deals them out by
    event, so that a customer's timeless rows don't meet in one task.
    """
    s = epoch_seconds(spec.time)
    rows = df.withColumn("_s", s).withColumn("_spread", F.when(F.col("_s").isNull(), F.xxhash64(spec.order_id)).otherwise(0))
    same_second = W.partitionBy(spec.entity, "_s", "_spread")
    rows = rows.select(
        "*",
        (F.row_number().over(same_second.orderBy(spec.order_id)) - 1).alias("_j"),
    )
    return rows


def _measures(spec: TimelineSpec) -> list[str]:
    """Per period the number of events, that of known amounts and the sum of these."""
    return [f"_{m}{i}" for i, _ in enumerate(spec.periods) for m in ("n", "na", "sa")]


def _points(rows: DataFrame, spec: TimelineSpec, with_windows: bool, block_seconds: int) -> DataFrame:
    """Every timed row where it happens (``_kind`` -1) and, if asked, where it leaves each trailing window.

    ``_over`` says that it leaves a window in the block after its own. Each (customer, block) is in one partition.
    """
    lengths = [*(spec.periods.values() if with_windows else ())]
    block = lambda s: F.floor(s / block_seconds)
    s = F.col("_s")
    places = [F.struct(s.alias("_t"), F.lit(-1).alias("_kind"), F.lit(False).alias("_over"))]
    places += [F.struct((s + p).alias("_t"), F.lit(i).alias("_kind"), (block(s + p) > block(s)).alias("_over")) for i, p in enumerate(lengths)]
    points = rows.where(s.isNotNull()).select(spec.entity, F.col(spec.amount).alias("_a"), F.inline(F.array(*places)))
    # Stated for all who read the points, so that these are shuffled once: a join by block would ask it of its own side only.
    return points.withColumn("_blk", block(F.col("_t"))).where("_blk is not null").repartition(spec.entity, "_blk")


def _key_windows(rows: DataFrame, spec: TimelineSpec, with_windows: bool, limit: int) -> DataFrame:
    """One row per (customer, second): its row count ``_n``, the previous such second ``_prev_s`` and the fast events before it.

    With windows, ``_here`` holds the measures of the trailing windows that end with this second, itself included,
    and ``_before`` those of the previous second. ``_own`` holds the measures of the second alone. ``_f0`` says
    whether the second's first event is fast, ``_fbefore`` how many earlier ones were.
    """
    e = spec.entity
    # No window is longer than a block, so that its events lie in the same block or the one before.
    block_seconds = max([spec.block_seconds, *(spec.periods.values() if with_windows else ())])
    dec = f"decimal(38,{spec.amount_scale})"
    kind = F.col("_kind")

    def measured(condition: Column) -> list[Column]:
        return [F.count_if(condition), F.count(F.when(condition, F.col("_a"))), F.coalesce(F.sum(F.when(condition, F.col("_exact"))), F.lit(0).cast(dec))]

    sums = [c.alias(f"_own_{m}") for m, c in zip(("n", "na", "sa"), measured(kind == -1))]
    for i, _ in enumerate(spec.periods if with_windows else ()):
        sums += [c.alias(f"_out_{m}{i}") for m, c in zip(("n", "na", "sa"), measured(kind == i))]
        sums += [c.alias(f"_over_{m}{i}") for m, c in zip(("n", "na", "sa"), measured((kind == i) & F.col("_over")))]
    points = _points(rows, spec, with_windows, block_seconds).withColumn("_exact", exact_amount("_a", spec.amount_scale))
    seconds = points.groupBy(e, "_blk", F.col("_t").alias("_s")).agg(*sums)

    in_order = W.partitionBy(e, "_blk").orderBy("_s")
    until_now = in_order.rowsBetween(W.unboundedPreceding, W.currentRow)
    whole = in_order.rowsBetween(W.unboundedPreceding, W.unboundedFollowing)
    here = []
    if with_windows:
        # In the window: what came over from the block before, plus what has happened, less what has left.
        value = lambda m: F.sum(f"_over_{m}").over(whole) + F.sum(F.col(f"_own_{m.rstrip('0123456789')}") - F.col(f"_out_{m}")).over(until_now)
        here = [value(m[1:]).cast(dec if m.startswith("_sa") else "long").alias(m) for m in _measures(spec)]
    keys = seconds.select(e, "_blk", "_s", "_own_n", "_own_na", "_own_sa", *here).where("_own_n > 0")
    keys = keys.select(e, "_blk", "_s", F.struct("_own_n", "_own_na", "_own_sa").alias("_own"), F.struct("_s", *_measures(spec)[: len(here)]).alias("_here"))
    keys = keys.withColumn("_before", F.lag("_here").over(in_order))
    fast = lambda before: (F.coalesce(F.col("_s") - before, F.lit(0)) < limit).cast("long")
    # A block's first second is judged below, when the block before it is known.
    keys = keys.withColumn("_f0", F.when(F.col("_before").isNotNull(), fast(F.col("_before._s"))))
    keys = keys.withColumn("_fk", F.col("_own._own_n") - 1 + F.coalesce("_f0", F.lit(0)))
    keys = keys.withColumn("_fbefore", F.sum("_fk").over(until_now) - F.col("_fk"))

    blocks = keys.groupBy(e, "_blk").agg(F.min("_s").alias("_s"), F.max("_here").alias("_last"), F.sum("_fk").alias("_fk"))
    by_block = W.partitionBy(e).orderBy("_blk")
    blocks = blocks.select("*", F.lag("_last").over(by_block).alias("_carried"))
    blocks = blocks.withColumn("_first_fast", fast(F.col("_carried._s"))).withColumn("_fk", F.col("_fk") + F.col("_first_fast"))
    blocks = blocks.select(e, "_blk", "_carried", "_first_fast", (F.sum("_fk").over(by_block) - F.col("_fk")).alias("_earlier"))

    first = F.col("_f0").isNull()
    return keys.join(blocks, [e, "_blk"]).select(
        e,
        "_s",
        "_own",
        "_here",
        F.coalesce("_before", "_carried").alias("_before"),
        F.coalesce("_f0", "_first_fast").alias("_f0"),
        (F.col("_earlier") + F.col("_fbefore") + F.when(first, 0).otherwise(F.col("_first_fast"))).alias("_fbefore"),
    )


def _window_values(spec: TimelineSpec, source: str, prefix: str, without_own: bool = False) -> list[Column]:
    """Counts, sums and means of the trailing windows held in ``source``, with or without the second itself."""
    out = []
    for i, name in enumerate(spec.periods):
        cnt, na, sa = (F.col(f"{source}._{m}{i}") for m in ("n", "na", "sa"))
        if without_own:
            cnt, na, sa = cnt - F.col("_own._own_n"), na - F.col("_own._own_na"), sa - F.col("_own._own_sa")
        total = sa.cast("double")
        out += [
            cnt.cast("long").alias(f"{prefix}cnt_{name}"),
            total.alias(f"{prefix}sum_{name}"),
            F.when(na > 0, total / na).alias(f"{prefix}mean_{name}"),
        ]
    return out


def busy_entities(df: DataFrame, entity: str, most: int) -> DataFrame:
    """The entities with more than ``most`` rows, as ``_busy``. There are few of them, since each has many rows."""
    return df.groupBy(F.col(entity).alias("_busy")).count().where(F.col("count") > most).select("_busy")


def split_by_activity(df: DataFrame, busy: DataFrame, entity: str, time: str) -> tuple[DataFrame, DataFrame]:
    """Rows that a window over their entity may hold, and all others: those of busy entities and those without an entity or a time."""
    marked = df.join(F.broadcast(busy), F.col(entity) == F.col("_busy"), "left")
    usual = F.col(entity).isNotNull() & F.col(time).isNotNull() & F.col("_busy").isNull()
    return marked.where(usual).drop("_busy"), marked.where(~usual).drop("_busy")


def _usual_timeline(df: DataFrame, spec: TimelineSpec, windows: Sequence[str], fast_flag: tuple[str, int] | None, prefix: Callable[[str], str]) -> DataFrame:
    """``event_timeline`` for rows with a customer and a time, where no customer has many: one shuffle and one sort."""
    in_order = W.partitionBy(spec.entity).orderBy("_s", spec.order_id)
    by_second = W.partitionBy(spec.entity).orderBy("_s")
    amount = F.col(spec.amount) if spec.amount in df.columns else F.lit(None).cast("double")
    rows = df.select("*", epoch_seconds(spec.time).alias("_s"), amount.alias("_a"), exact_amount(amount, spec.amount_scale).alias("_exact"))
    rows = rows.select("*", (F.col("_s") - F.lag("_s").over(in_order)).alias("gap"))
    out = [F.coalesce("gap", F.lit(0)).cast("long").alias("time_diff"), F.col("gap").cast("long")]

    def measured(seconds: int, names: Sequence[str]) -> list[Column]:
        frame = by_second.rangeBetween(1 - seconds, 0)
        total = F.coalesce(F.sum("_exact").over(frame), F.lit(0).cast(f"decimal(38,{spec.amount_scale})"))
        return [c.alias(n) for c, n in zip((F.count(F.lit(1)).over(frame), F.count("_a").over(frame), total), names)]

    if windows:
        names = _measures(spec)
        here = [c for i, p in enumerate(spec.periods.values()) for c in measured(p, names[3 * i : 3 * i + 3])]
        own = ["_own_n", "_own_na", "_own_sa"]
        rows = rows.select("*", *here, *(measured(1, own) if "before" in windows else ()))
        rows = rows.withColumn("_here", F.struct(*names))
        if "before" in windows:
            rows = rows.withColumn("_own", F.struct(*own))
        if "previous_event" in windows:
            rows = rows.withColumn("_before", F.lag("_here").over(in_order))
        for m in windows:
            out += _window_values(spec, "_before" if m == "previous_event" else "_here", prefix(m), without_own=m == "before")
    if fast_flag is not None:
        name, limit = fast_flag
        earlier = in_order.rowsBetween(W.unboundedPreceding, -1)
        rows = rows.withColumn("_fast", (F.coalesce("gap", F.lit(0)) < limit).cast("long"))
        rows = rows.withColumn("_prior", F.sum("_fast").over(earlier))
        out.append(F.col("_prior").alias(f"prior_{name}"))
    return rows.select(*df.columns, *out)


def event_timeline(
    df: DataFrame,
    spec: TimelineSpec | None = None,
    windows: Sequence[str] = (),
    fast_flag: tuple[str, int] | None = None,
) -> DataFrame:
    """Adds per-event timeline columns to ``df``, whose ``spec.time`` is a parsed timestamp.

    Always added: ``time_diff`` (whole seconds since the customer's previous
    event in (time, event id) order, 0 for the first) and ``gap`` (the same but
    null for the first event). ``windows`` selects trailing-window columns
    ``cnt_<p>``, ``sum_<p>``, ``mean_<p>`` for each period:

    - ``inclusive``: frame (t - p, t], same-time events included;
    - ``before``: frame (t - p, t), only strictly earlier events;
    - ``previous_event``: the inclusive values of the customer's previous event,
      null for the first event (the trailing features of the feature table).

    With several modes the names get a ``<mode>_`` prefix. ``fast_flag``
    ``(name, limit)`` adds ``prior_<name>``: how many of the customer's strictly
    earlier events had a gap below ``limit`` (the first event counts as gap 0),
    null for the first event.

    Rows whose time is null get null in every added column and enter no other
    row's gap or window.
    """
    spec = spec or TimelineSpec()
    for m in windows:
        if m not in WINDOW_MODES:
            raise ValueError(f"unknown window mode {m!r}")
    prefix = (lambda m: f"{m}_") if len(windows) > 1 else (lambda m: "")
    usual, others = split_by_activity(df, busy_entities(df.where(F.col(spec.time).isNotNull()), spec.entity, spec.busy), spec.entity, spec.time)
    return _usual_timeline(usual, spec, windows, fast_flag, prefix).unionByName(_spread_timeline(others, spec, windows, fast_flag, prefix))


def _spread_timeline(df: DataFrame, spec: TimelineSpec, windows: Sequence[str], fast_flag: tuple[str, int] | None, prefix: Callable[[str], str]) -> DataFrame:
    """``event_timeline`` for any rows, without a window over all rows of a customer."""
    e = spec.entity
    names = [f"{s}_{p}" for p in spec.periods for s in ("cnt", "sum", "mean")]

    rows = _ranked_rows(df, spec)
    timed = df.select(e, epoch_seconds(spec.time).alias("_s"), *([spec.amount] if spec.amount in df.columns else [F.lit(None).cast("double").alias(spec.amount)]))
    kw = _key_windows(timed, spec, bool(windows), fast_flag[1] if fast_flag else 0)
    key_cols: list[str | Column] = [e, "_s", F.col("_before._s").alias("_prev_s")]
    for m in windows:
        if m == "previous_event":
            # Only a second's later events see the second itself.
            several = F.col("_own._own_n") > 1
            key_cols += [F.when(several, v).alias(f"_self_{n}") for v, n in zip(_window_values(spec, "_here", ""), names)]
            key_cols += _window_values(spec, "_before", "_prev_")
        else:
            key_cols += _window_values(spec, "_here", prefix(m), without_own=m == "before")
    if fast_flag is not None:
        key_cols += ["_f0", "_fbefore"]

    kw = kw.select(*key_cols, F.lit(0).cast("long").alias("_spread"))
    joined = rows.join(kw, [e, "_s", "_spread"], "left")

    first = F.col("_j") == 0
    has_time = F.col("_s").isNotNull()
    gap = F.when(has_time, F.when(first, F.col("_s") - F.col("_prev_s")).otherwise(F.lit(0)))
    out: list[Column] = [
        F.when(has_time, F.coalesce(gap, F.lit(0))).cast("long").alias("time_diff"),
        gap.cast("long").alias("gap"),
    ]
    for m in windows:
        if m == "previous_event":
            out += [
                F.when(first, F.col(f"_prev_{n}")).otherwise(F.col(f"_self_{n}")).alias(prefix(m) + n) for n in names
            ]
        else:
            out += [F.col(prefix(m) + n) for n in names]
    if fast_flag is not None:
        j = F.col("_j")
        prior = F.col("_fbefore") + F.when(j >= 1, F.col("_f0")).otherwise(F.lit(0)) + F.greatest(j - 1, F.lit(0))
        first_event = first & F.col("_prev_s").isNull()
        out.append(F.when(has_time & ~first_event, prior).cast("long").alias(f"prior_{fast_flag[0]}"))
    return joined.select(*[F.col(c) for c in df.columns], *out)
