"""Toxicity scores from two class-conditional Kneser-Ney models over byte n-grams.

One model is learnt from toxic texts and one from ordinary ones. Both back off to
the same continuation counts, so that an expression too rare to tell the classes
apart is as likely under either. A text is as toxic as its most toxic passage:
the largest difference of the two log-likelihoods per byte over any stretch of
``PASSAGE`` bytes, which a long harmless remainder doesn't dilute.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window, functions as F

from riskframe.llm.joins import limit_batches
from riskframe.session import cut_lineage

ORDER = 5
DISCOUNT = 0.75
PASSAGE = 16
# N-grams of either class are counted in blocks of about this many.
BLOCK_BYTES = 1 << 20
SCORE_STEPS = 50


def ngrams(text: str | None) -> np.ndarray:
    """The byte n-grams of the lower-case text after a space, each packed into a long."""
    raw = np.frombuffer((" " + (text or "").lower()).encode("utf-8", "surrogatepass"), np.uint8)
    size = max(len(raw) - ORDER + 1, 0)
    grams = np.zeros(size, np.int64)
    for i in range(ORDER):
        grams = (grams << 8) | raw[i : i + size]
    return grams


class GramTable:
    """Numbers by n-gram, in a table with room for twice as many; it grows with the n-grams and mixes none of them up."""

    FREE = -1

    def __init__(self, grams: np.ndarray, values: np.ndarray):
        self.bits = max(4, (2 * len(grams)).bit_length())
        home = self._home(grams)
        order = np.argsort(home, kind="stable")
        # Each n-gram takes the first free place from its own on.
        place = np.arange(len(grams)) + np.maximum.accumulate(home[order] - np.arange(len(grams))) if len(grams) else home
        self.grams = np.full(max(1 << self.bits, place.max(initial=0) + 1) + 1, self.FREE, np.int64)
        self.values = np.full(len(self.grams), np.nan, np.float32)
        self.grams[place], self.values[place] = grams[order], values[order]

    def _home(self, grams: np.ndarray) -> np.ndarray:
        return ((grams.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def __getitem__(self, grams: np.ndarray) -> np.ndarray:
        """The numbers of the n-grams; NaN for those that aren't in the table."""
        found, left, at = np.full(len(grams), np.nan, np.float32), np.arange(len(grams)), self._home(grams)
        while len(left):
            there = self.grams[at]
            same = there == grams[left]
            found[left[same]] = self.values[at[same]]
            on = ~same & (there != self.FREE)
            left, at = left[on], at[on] + 1
        return found


def _count_ngrams(labelled: DataFrame) -> DataFrame:
    """``gram``, ``toxic`` and ``ordinary``: how often each n-gram occurs in texts of either class."""

    def summed(texts: list[np.ndarray], toxic: bool) -> pd.DataFrame:
        gram, n = np.unique(np.concatenate(texts), return_counts=True)
        return pd.DataFrame({"gram": gram, "toxic": n if toxic else 0, "ordinary": 0 if toxic else n})

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        texts: dict[bool, list[np.ndarray]] = {False: [], True: []}
        sizes = {False: 0, True: 0}
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"] == 1):
                grams = ngrams(text)
                texts[toxic].append(grams)
                sizes[toxic] += len(grams)
                if sizes[toxic] >= BLOCK_BYTES:
                    yield summed(texts[toxic], toxic)
                    texts[toxic], sizes[toxic] = [], 0
        for toxic, size in sizes.items():
            if size:
                yield summed(texts[toxic], toxic)

    parts = labelled.select("text", F.col("toxic").cast("int").alias("toxic")).mapInPandas(count, "gram long, toxic long, ordinary long")
    return cut_lineage(parts.groupBy("gram").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")))


def _last_bytes(gram: Column, size: int) -> Column:
    return gram.bitwiseAND(F.lit((1 << (8 * size)) - 1))


def _shared_backoff(grams: DataFrame, size: int) -> DataFrame:
    """``gram`` of ``size`` bytes and ``backoff``, the probability of its last byte after the others.

    It rests on the number of different bytes that precede the n-gram anywhere, in either class.
    """
    counts = cut_lineage(grams.groupBy(_last_bytes(F.col("gram"), size).alias("gram")).agg(F.count(F.lit(1)).alias("n")))
    same_history = Window.partitionBy(F.shiftright("gram", 8))
    shares = counts.select("gram", "n", F.sum("n").over(same_history).alias("total"), F.count("n").over(same_history).alias("kinds"))
    if size == 1:
        shares = shares.withColumn("lower", F.lit(1 / 256))
    else:
        lower = _shared_backoff(counts, size - 1).select(F.col("gram").alias("end"), F.col("backoff").alias("lower"))
        shares = shares.join(lower, _last_bytes(F.col("gram"), size - 1) == F.col("end"))
    return shares.select("gram", ((F.col("n") - DISCOUNT + DISCOUNT * F.col("kinds") * F.col("lower")) / F.col("total")).alias("backoff"))


def _log_ratios(grams: DataFrame) -> DataFrame:
    """Per n-gram ``seen``, the log-likelihood ratio of its last byte, and ``unseen``, that of any byte new after its history."""
    backoff = _shared_backoff(grams, ORDER - 1).select(F.col("gram").alias("end"), "backoff")
    same_history = Window.partitionBy(F.shiftright("gram", 8))

    def model(n: str) -> tuple[Column, Column]:
        total = F.sum(n).over(same_history)
        spare = F.when(total > 0, DISCOUNT * F.sum((F.col(n) > 0).cast("int")).over(same_history) / total).otherwise(1.0)
        return F.when(total > 0, F.greatest(F.col(n) - DISCOUNT, F.lit(0.0)) / total).otherwise(0.0), spare

    (own_t, spare_t), (own_o, spare_o) = model("toxic"), model("ordinary")
    joined = grams.join(backoff, _last_bytes(F.col("gram"), ORDER - 1) == F.col("end"))
    return joined.select(
        "gram",
        (F.col("toxic") + F.col("ordinary")).alias("n"),
        F.log((own_t + spare_t * F.col("backoff")) / (own_o + spare_o * F.col("backoff"))).alias("seen"),
        F.log(spare_t / spare_o).alias("unseen"),
    )


def _table(ratios: DataFrame, value: str) -> GramTable:
    """The ratios by n-gram; twelve bytes for each go to the driver and twice or four times as many to every worker."""
    found = ratios.select("gram", F.col(value).cast("float").alias("ratio")).toArrow()
    return GramTable(found["gram"].to_numpy(), found["ratio"].to_numpy())


@dataclass
class ToxicityModel:
    """Ratios by n-gram and by history, and the logistic curve that turns a passage's ratio into a score."""

    seen: GramTable
    unseen: GramTable
    slope: float = 1.0
    offset: float = 0.0


def worst_passage(text: str | None, seen: GramTable, unseen: GramTable) -> float:
    """The largest log-likelihood ratio per byte over any passage of the text."""
    grams = ngrams(text)
    ratios = seen[grams]
    new = np.isnan(ratios)
    ratios[new] = unseen[grams[new] >> 8]
    sums = np.concatenate([[0.0], np.cumsum(np.nan_to_num(ratios), dtype=np.float64)])
    span = min(PASSAGE, len(grams))
    return float((sums[span:] - sums[: len(sums) - span]).max()) / PASSAGE


def passage_ratios(docs: DataFrame, model: ToxicityModel, text_col: str = "text", into: str = "ratio") -> DataFrame:
    """Add the log-likelihood ratio per byte of each text's most toxic passage."""
    limit_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast((model.seen, model.unseen))

    @F.pandas_udf("double")
    def ratio(texts: pd.Series) -> pd.Series:
        seen, unseen = shared.value
        return pd.Series([worst_passage(text, seen, unseen) for text in texts], dtype="float64")

    return docs.withColumn(into, ratio(F.col(text_col)))


def _logistic_curve(x: np.ndarray, toxic: np.ndarray, ordinary: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a lightly penalised logistic fit to counts at ``x``."""
    points, weights = np.stack([x, np.ones_like(x)]), np.array([0.0, 0.0])
    for _ in range(100):
        share = 1 / (1 + np.exp(-np.clip(weights @ points, -30, 30)))
        gradient = points @ (toxic - (toxic + ordinary) * share) - 0.01 * weights
        curvature = (points * ((toxic + ordinary) * share * (1 - share))) @ points.T + 0.01 * np.eye(2)
        step = np.linalg.solve(curvature, gradient)
        weights = weights + step * min(1.0, 5 / max(np.abs(step).max(), 1e-12))
        if np.abs(step).max() < 1e-8:
            break
    return float(weights[0]), float(weights[1])


def with_labels(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``text`` and ``toxic`` of the labelled documents. The labels grow with the corpus, so both sides are shuffled at any size."""
    labels = labels.select(F.col(id_col).alias("labelled_id"), "toxic").where("toxic is not null").hint("merge")
    return docs.select(F.col(id_col).alias("document_id"), "text").join(labels, F.col("document_id") == F.col("labelled_id")).select("text", "toxic")


def fit(labelled: DataFrame) -> ToxicityModel:
    """Learn from all rows of ``text`` and ``toxic`` (0 or 1); null labels are left out, null texts count as empty.

    A fifth of the texts, copies together, is kept out of the n-gram counts to
    set the scale of the scores. Without labels of both classes, every text gets the score 0.
    """
    labelled = labelled.where("toxic is not null").select("text", F.col("toxic").cast("int").alias("toxic"))
    labelled = labelled.withColumn("scale", F.pmod(F.xxhash64("text"), F.lit(5)) == 0)
    limit_batches(labelled.sparkSession)
    labelled = cut_lineage(labelled)
    ratios = cut_lineage(_log_ratios(_count_ngrams(labelled.where("not scale"))))
    histories = ratios.groupBy(F.shiftright("gram", 8).alias("gram")).agg(F.any_value("unseen").alias("unseen"))
    model = ToxicityModel(_table(ratios, "seen"), _table(histories, "unseen"))
    scored = passage_ratios(labelled.where("scale"), model)
    steps = scored.groupBy(F.round(F.col("ratio") * SCORE_STEPS).alias("step")).agg(F.sum("toxic").alias("toxic"), F.count("toxic").alias("n"))
    steps = steps.toPandas()  # ratios per byte stay within a few dozen, in steps of a fiftieth
    toxic = steps["toxic"].to_numpy(float)
    ordinary = steps["n"].to_numpy(float) - toxic
    if toxic.sum() and ordinary.sum():
        model.slope, model.offset = _logistic_curve(steps["step"].to_numpy(float) / SCORE_STEPS, toxic, ordinary)
    else:
        model.slope, model.offset = 0.0, -math.inf
    return model


def score(docs: DataFrame, model: ToxicityModel, text_col: str = "text", into: str = "toxicity") -> DataFrame:
    """Add a toxicity between 0 and 1 to every row; a column of that name is replaced.

    Null and empty texts are scored as a text without any toxic passage. Repeated rows stay, and an empty table gives an empty one.
    """
    line = model.slope * F.col(into) + model.offset if model.slope else F.lit(float("-inf"))
    return passage_ratios(docs, model, text_col, into).withColumn(into, 1 / (1 + F.exp(-line)))
