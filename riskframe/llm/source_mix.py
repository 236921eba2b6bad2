"""Mixing sources to target weights by hash thresholds, without sorting the documents.

Every document draws a fixed number from its id. Words are summed by source and
range of that number; the range in which a source's budget runs out is refined
until it holds one document, and a plain filter on the number makes the mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from riskframe.session import cut_lineage

DRAW_BITS = 60
STEP_BITS = 12
# A document with more than this share of its source's words is placed one by
# one; a source has fewer than 1,000 such documents, whatever its size.
LARGE_SHARE = 0.001


def word_count(text: Column) -> Column:
    """Number of words, runs of anything but ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def cycling_weights(sources: DataFrame, weights: tuple[float, ...] = (1.0, 2.0, 3.0)) -> DataFrame:
    """Give the sources, in code point order with null last, the listed weights in turn."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")))


def source_targets(sources: DataFrame, total_share: float = 1.0, max_repeats: int = 3) -> DataFrame:
    """Add ``target`` to one row per source with ``source_size`` and a positive ``weight``.

    The sources share ``total_share`` of all words by weight, but none gets more
    than ``max_repeats`` times its own size; what it can't use goes to the others
    by weight. In order of size per weight, a source is full when an equal level
    for it and all later ones would exceed its limit; the first source that isn't
    full fixes the level of all the rest.
    """
    limit, everything = F.col("source_size") * float(max_repeats), Window.partitionBy()
    in_order = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    from_here = in_order.rowsBetween(0, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) * total_share - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    return (
        sources.withColumn("level", left / F.sum("weight").over(from_here))
        .withColumn("level", F.max(F.when(F.col("level") * F.col("weight") < limit, F.col("level"))).over(everything))
        .withColumn("target", F.coalesce(F.least(limit, F.col("level") * F.col("weight")), limit))
        .drop("level")
    )


def _hash_thresholds(cells: DataFrame, budgets: DataFrame) -> DataFrame:
    """Per source the last draw that its budget covers; sources whose budget covers everything are left out.

    ``cells`` has ``source_no``, ``draw`` and ``size``; ``budgets`` has ``source_no`` and ``budget``.
    """
    edge = None
    for shift in range(DRAW_BITS - STEP_BITS, -1, -STEP_BITS):
        part = F.shiftright("draw", shift).alias("range")
        if edge is None:
            # Summed before budgets are looked up by source alone, so that no task gets all documents of a source.
            sums = cut_lineage(cells.groupBy("source_no", part).agg(F.sum("size").alias("size")))
            sums = sums.join(budgets.withColumnRenamed("budget", "left"), "source_no")
        else:
            inside = cells.withColumn("range", F.shiftright("draw", shift + STEP_BITS)).join(edge, ["source_no", "range"])
            sums = inside.groupBy("source_no", "left", part).agg(F.sum("size").alias("size"))
        running = F.sum("size").over(Window.partitionBy("source_no").orderBy("range"))
        over = sums.withColumn("before", running - F.col("size")).where(F.col("before") + F.col("size") > F.col("left"))
        edge = cut_lineage(
            over.groupBy("source_no").agg(
                F.min("range").alias("range"),
                F.min_by(F.col("left") - F.col("before"), "range").alias("left"),
                F.min_by("size", "range").alias("edge_size"),
            )
        )
    # The document at the edge is taken if that comes nearer to the budget.
    return edge.select("source_no", (F.col("range") - (F.col("left") * 2 < F.col("edge_size")).cast("long")).alias("last_draw"))


def _fitting(documents: Column, budget: Column) -> Column:
    """Of (draw, size) pairs in order of their draw, the draws of those that still fit into the budget, and the words left."""
    start = F.struct(budget.cast("double").alias("left"), F.array().cast("array<bigint>").alias("draws"))

    def add(state: Column, doc: Column) -> Column:
        fits = doc["size"] <= state["left"]
        return F.struct(
            F.when(fits, state["left"] - doc["size"]).otherwise(state["left"]).alias("left"),
            F.when(fits, F.concat(state["draws"], F.array(doc["draw"]))).otherwise(state["draws"]).alias("draws"),
        )

    return F.aggregate(F.array_sort(documents), start, add)


def mix_sources(
    docs: DataFrame,
    weights=cycling_weights,
    total_share: float = 1.0,
    max_repeats: int = 3,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    into: str = "mix",
) -> DataFrame:
    """Add a struct column: ``size``, ``source_size``, ``target`` and ``copies``, how often the mix takes the document.

    ``weights`` is a function that adds a positive ``weight`` to a table of sources
    (``source``, ``source_size``). A source with a target of 2.4 times its size has
    every document taken twice, and those with a low draw a third time. Draws come from
    ids, so reruns agree, and a larger budget only ever adds documents below the
    limit of ``LARGE_SHARE``. Whole documents are taken, never parts.

    Null sources form one source. Null texts and texts without words have size 0
    and are taken as often as their draw says. Rows that repeat an id share its draw
    and are taken or left together, as are rows without an id. An input column named as
    ``into`` is replaced. An empty table gives an empty result.
    """
    number = F.shiftrightunsigned(F.xxhash64(F.col(id_col)), 64 - DRAW_BITS)
    rows = docs.select(
        F.struct("*").alias("doc"),
        F.col(source_col).alias("source"),
        word_count(F.col(text_col)).alias("size"),
        number.alias("draw"),
    )
    sizes = cut_lineage(rows.groupBy("source", "draw").agg(F.sum("size").alias("size")))
    sources = weights(sizes.groupBy("source").agg(F.sum("size").alias("source_size")))
    sources = source_targets(sources, total_share, max_repeats)
    whole = F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))
    sources = cut_lineage(
        sources.withColumn("source_no", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
        .withColumn("whole", whole)
        .withColumn("rest", F.col("target") - whole * F.col("source_size"))
    )
    of_source = sources.select(F.col("source").alias("s_source"), "source_no", "source_size", "rest")
    cells = sizes.join(of_source, F.col("source").eqNullSafe(F.col("s_source")))
    is_large = F.col("size") > F.col("source_size") * LARGE_SHARE

    large = (
        cells.where(is_large)
        .groupBy("source_no", "source_size", "rest")
        .agg(F.sum("size").alias("words"), F.collect_list(F.struct("draw", "size")).alias("documents"))
    )
    fair = F.col("rest") * F.col("words") / F.col("source_size")
    least = F.col("rest") - (F.col("source_size") - F.col("words"))
    large = cut_lineage(
        large.withColumn("budget", F.greatest(fair, least)).select(
            "source_no", "budget", _fitting(F.col("documents"), F.col("budget")).alias("fitting")
        )
    )
    budgets = sources.join(large, "source_no", "left").select(
        "source_no",
        (F.col("rest") - F.coalesce(F.col("budget") - F.col("fitting.left"), F.lit(0.0))).alias("budget"),
    )
    small = cells.where(~is_large).select("source_no", "draw", "size")
    last = _hash_thresholds(small, budgets)
    plan = cut_lineage(
        sources.join(last, "source_no", "left")
        .join(large.select("source_no", F.col("fitting.draws").alias("draws")), "source_no", "left")
        .select(F.col("source").alias("s_source"), "source_size", "target", "whole", "rest", "last_draw", "draws")
    )
    picked = F.when(is_large, F.array_contains(F.coalesce("draws", F.array().cast("array<bigint>")), F.col("draw"))).otherwise(
        (F.col("rest") > 0) & (F.col("draw") <= F.coalesce("last_draw", F.lit(1 << DRAW_BITS)))
    )
    return rows.join(plan, F.col("source").eqNullSafe(F.col("s_source"))).select(
        *[F.col("doc").getField(c).alias(c) for c in docs.columns if c != into],
        F.struct("size", "source_size", "target", (F.col("whole") + picked.cast("long")).alias("copies")).alias(into),
    )


def take_mix(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus itself: each document as many times as the mix takes it, with its own columns."""
    into = "mix"
    while into in docs.columns:
        into += "_"
    mixed = mix_sources(docs, into=into, **options)
    copies = F.array_repeat(F.lit(True), F.col(into)["copies"].cast("int"))
    return mixed.withColumn(into, F.explode(copies)).drop(into)
